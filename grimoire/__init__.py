"""grimoire: Spark jobs that turn stored game-wiki pages into clean catalogue tables.

The package reads a table of fetched pages (and files left by earlier crawl runs),
extracts records from the HTML once per page, and builds typed list, detail,
hierarchy and report tables with the DataFrame API.

Layout:
  sources/    readers for the input tables, crawl files and the page store; file writers
  functions/  Column-level cleaning helpers and the small HTML tree used inside tasks
  operators/  DataFrame -> DataFrame building blocks (page status, keep-latest, fills, ...)
  plans/      the jobs: one function per table, each taking (spark, data_dir)
  streaming/  incremental jobs over the fetch table read as a stream
"""

SITE_ORIGIN = "https://lorewiki.example"
