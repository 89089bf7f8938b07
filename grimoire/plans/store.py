"""Page-store jobs: fetch status, current pages, refresh, change log, coverage, url keys.

Each job takes (spark, data_dir) where data_dir holds the input tables, and returns a
DataFrame. Only page_store_write touches storage, in the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire import SITE_ORIGIN
from grimoire.functions.text import absolute_url, utrim, without_query
from grimoire.operators import pages as P
from grimoire.session import new_run_dir
from grimoire.sources.tables import search_settings, wiki_pages
from grimoire.sources.page_store import read_page_store, write_page_store


def page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every distinct fetch as missing, rate_limited, not_found, incomplete or ok."""
    return P.page_status(wiki_pages(spark, data_dir))


def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest usable version of every page: the input of all extraction jobs."""
    return P.current_pages(wiki_pages(spark, data_dir))


def page_store_write(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write current pages as a store partitioned by chronicle and kind, and read it back.

    Each write adds a snapshot and reads keep the latest version per page, so running
    it twice over the same input leaves the same store content; nothing is rewritten.
    """
    root = root or new_run_dir(spark, "page-store")
    pages = P.current_pages(wiki_pages(spark, data_dir))
    write_page_store(pages, root)
    return read_page_store(spark, root)


def page_refresh(spark: SparkSession, data_dir: str, cutoff: str = "2026-06-01 00:00:00") -> DataFrame:
    """Per page, the fresh fetch when usable, else the stored one, else none."""
    return P.page_refresh(wiki_pages(spark, data_dir), cutoff)


def page_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page with a usable fetch: fetches, usable fetches, content versions and dates."""
    return P.page_change_log(wiki_pages(spark, data_dir))


def crawl_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chronicle and kind: rows, fetches, pages, usable pages and failure counts."""
    return P.crawl_coverage(wiki_pages(spark, data_dir))


def url_page_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A store key for every distinct stored url."""
    urls = wiki_pages(spark, data_dir).select("url").distinct()
    return urls.select("url", P.derived_page_key("url").alias("derived_key"))


def url_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored urls and card links made absolute, with and without query string."""
    from grimoire.plans.generic import page_links_raw

    stored = wiki_pages(spark, data_dir).select(F.col("url").alias("raw"))
    linked = page_links_raw(spark, data_dir).select(F.col("href").alias("raw"))
    raw = stored.unionByName(linked).where(F.col("raw").isNotNull()).distinct()
    absolute = absolute_url(utrim("raw"))
    return raw.select("raw", absolute.alias("absolute_url")).withColumn(
        "without_query", without_query("absolute_url")
    )


def search_page_urls(spark: SparkSession, data_dir: str, origin: str = SITE_ORIGIN) -> DataFrame:
    """One list page url per search and page number, up to the search's page cap."""
    s = search_settings(spark, data_dir)
    pages = s.where(F.col("max_pages") >= 1).withColumn(
        "page_no", F.explode(F.sequence(F.lit(1), F.col("max_pages").cast("int")))
    )
    url = F.concat(
        F.lit(origin + "/search/"), F.col("kind"), F.lit("?sid="), F.col("search_id").cast("string"),
        F.lit("&page="), F.col("page_no").cast("string"),
    )
    return pages.select(
        F.col("search_id").cast("bigint").alias("search_id"),
        F.col("page_no").cast("int").alias("page_no"),
        url.alias("url"),
        F.col("level_min").cast("int"),
        F.col("level_max").cast("int"),
        "race",
        F.col("page_size").cast("int"),
    )


# Reference SQL (DuckDB) stating what the page-store jobs return, used by the tests.

_STATUS_CASE = """
  CASE WHEN html IS NULL OR html = '' THEN 'missing'
       WHEN contains(html, '429 Too Many Requests') THEN 'rate_limited'
       WHEN contains(lower(html), '404') AND contains(lower(html), 'not found') THEN 'not_found'
       WHEN length(html) < 5000 THEN 'incomplete'
       ELSE 'ok' END"""

PAGE_STATUS_SQL = f"""
SELECT DISTINCT fetch_id, chronicle, kind, page_key, fetched_at,
  {_STATUS_CASE} AS status_label,
  CAST(coalesce(length(html), 0) AS INTEGER) AS html_chars
FROM wiki_pages
"""

CURRENT_PAGES_SQL = f"""
WITH f AS (
  SELECT DISTINCT fetch_id, chronicle, kind, page_key, fetched_at, url, html, {_STATUS_CASE} = 'ok' AS usable
  FROM wiki_pages),
n AS (SELECT chronicle, kind, page_key, count(DISTINCT fetch_id) AS n_fetches FROM f GROUP BY ALL),
c AS (SELECT * FROM f WHERE usable
      QUALIFY row_number() OVER (PARTITION BY chronicle, kind, page_key ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT c.chronicle, c.kind, c.page_key, c.fetch_id, c.fetched_at,
  CASE WHEN starts_with(c.url, '/') THEN 'https://lorewiki.example' || c.url ELSE c.url END AS url,
  c.html, n.n_fetches
FROM c JOIN n ON c.chronicle IS NOT DISTINCT FROM n.chronicle AND c.kind = n.kind AND c.page_key = n.page_key
"""

PAGE_REFRESH_SQL = f"""
WITH f AS (
  SELECT DISTINCT fetch_id, chronicle, kind, page_key, fetched_at,
    {_STATUS_CASE} = 'ok' AS usable,
    stored_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AS fresh
  FROM wiki_pages),
p AS (SELECT chronicle, kind, page_key,
        bool_or(fresh) AS has_fresh, bool_or(fresh AND usable) AS fresh_ok, bool_or(NOT fresh AND usable) AS stored_ok
      FROM f GROUP BY ALL),
pick AS (SELECT * FROM f WHERE usable
         QUALIFY row_number() OVER (PARTITION BY chronicle, kind, page_key, fresh ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT p.chronicle, p.kind, p.page_key,
  CASE WHEN p.fresh_ok THEN 'fresh' WHEN p.stored_ok THEN 'stored' ELSE 'none' END AS source,
  CASE WHEN p.fresh_ok THEN fr.fetch_id WHEN p.stored_ok THEN st.fetch_id END AS fetch_id,
  CASE WHEN p.fresh_ok THEN fr.fetched_at WHEN p.stored_ok THEN st.fetched_at END AS fetched_at,
  p.has_fresh AND NOT p.fresh_ok AS fresh_failed
FROM p
LEFT JOIN pick fr ON fr.fresh AND fr.chronicle IS NOT DISTINCT FROM p.chronicle AND fr.kind = p.kind AND fr.page_key = p.page_key
LEFT JOIN pick st ON NOT st.fresh AND st.chronicle IS NOT DISTINCT FROM p.chronicle AND st.kind = p.kind AND st.page_key = p.page_key
"""

PAGE_CHANGE_LOG_SQL = f"""
WITH f AS (
  SELECT DISTINCT fetch_id, chronicle, kind, page_key, fetched_at, html, {_STATUS_CASE} = 'ok' AS usable
  FROM wiki_pages),
cur AS (SELECT chronicle, kind, page_key, html FROM f WHERE usable
        QUALIFY row_number() OVER (PARTITION BY chronicle, kind, page_key ORDER BY fetched_at DESC, fetch_id DESC) = 1),
agg AS (SELECT chronicle, kind, page_key, count(*) AS n_fetches, count(*) FILTER (WHERE usable) AS n_usable,
          count(DISTINCT html) FILTER (WHERE usable) AS n_versions,
          min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
        FROM f GROUP BY ALL)
SELECT a.chronicle, a.kind, a.page_key, a.n_fetches, a.n_usable, a.n_versions, a.first_fetched_at,
  (SELECT min(f.fetched_at) FROM f WHERE f.usable AND f.html = c.html AND f.chronicle IS NOT DISTINCT FROM c.chronicle
     AND f.kind = c.kind AND f.page_key = c.page_key) AS current_since,
  a.last_fetched_at
FROM agg a JOIN cur c ON a.chronicle IS NOT DISTINCT FROM c.chronicle AND a.kind = c.kind AND a.page_key = c.page_key
"""

CRAWL_COVERAGE_SQL = f"""
WITH r AS (SELECT fetch_id, chronicle, kind, page_key, {_STATUS_CASE} AS s FROM wiki_pages),
d AS (SELECT DISTINCT fetch_id, chronicle, kind, page_key, s FROM r)
SELECT g.chronicle, g.kind, g.rows, d2.fetches, d2.pages, d2.usable_pages, d2.rate_limited, d2.not_found,
  d2.incomplete, d2.missing
FROM (SELECT chronicle, kind, count(*) AS rows FROM r GROUP BY ALL) g
JOIN (SELECT chronicle, kind, count(DISTINCT fetch_id) AS fetches, count(DISTINCT page_key) AS pages,
        count(DISTINCT page_key) FILTER (WHERE s = 'ok') AS usable_pages,
        count(DISTINCT fetch_id) FILTER (WHERE s = 'rate_limited') AS rate_limited,
        count(DISTINCT fetch_id) FILTER (WHERE s = 'not_found') AS not_found,
        count(DISTINCT fetch_id) FILTER (WHERE s = 'incomplete') AS incomplete,
        count(DISTINCT fetch_id) FILTER (WHERE s = 'missing') AS missing
      FROM d GROUP BY ALL) d2
ON g.chronicle IS NOT DISTINCT FROM d2.chronicle AND g.kind = d2.kind
"""

URL_PAGE_KEYS_SQL = """
SELECT url, coalesce(
  nullif(regexp_extract(regexp_replace(split_part(url, '?', 1), '^[a-zA-Z]+://[^/]*', ''),
                        '(^|/)(item|npc|quest|recipe|skill|class)/([^/]+)', 3), ''),
  md5(url)) AS derived_key
FROM (SELECT DISTINCT url FROM wiki_pages)
"""

SEARCH_PAGE_URLS_SQL = """
SELECT CAST(search_id AS BIGINT) AS search_id, CAST(n AS INTEGER) AS page_no,
  'https://lorewiki.example/search/' || kind || '?sid=' || CAST(search_id AS VARCHAR) || '&page=' || CAST(n AS VARCHAR) AS url,
  CAST(level_min AS INTEGER) AS level_min, CAST(level_max AS INTEGER) AS level_max, race,
  CAST(page_size AS INTEGER) AS page_size
FROM search_settings, range(1, max_pages + 1) t(n)
WHERE max_pages >= 1
"""
