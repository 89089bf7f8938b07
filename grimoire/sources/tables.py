"""Readers for the input tables.

Every table is one Parquet file (or folder) named ``<name>.parquet`` under a data
folder. Columns are selected by the callers, so Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

WIKI_PAGES = "wiki_pages"
CRAWL_FILES = "crawl_files"
ICON_FILES = "icon_files"
GLOSSARY = "glossary"
SEARCH_SETTINGS = "search_settings"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# Rows of the fetch table are whole HTML pages (tens of KB each), so the columnar
# Parquet reader's batch is sized in rows accordingly: 4096 rows per batch would hold
# hundreds of MB per task.
WIDE_ROW_BATCH = "256"
# Python tasks get pages in batches of this many bytes, where rows alone would allow hundreds of MB.
PYTHON_BATCH = str(16 << 20)


def tune_for_wide_rows(spark: SparkSession) -> None:
    """Lower the batches of page scans and of Python tasks unless the session already chose them."""
    key = "spark.sql.parquet.columnarReaderBatchSize"
    if spark.conf.get(key, "4096") == "4096":
        spark.conf.set(key, WIDE_ROW_BATCH)
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if key not in spark.conf.getAll:
        spark.conf.set(key, PYTHON_BATCH)


def wiki_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_for_wide_rows(spark)
    return read_table(spark, data_dir, WIKI_PAGES)


def crawl_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CRAWL_FILES)


def icon_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ICON_FILES)


def glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GLOSSARY)


def search_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SEARCH_SETTINGS)
