"""Page-store operators: classify fetches, pick the current version of every page.

A page is (chronicle, kind, page_key); a NULL chronicle is one value, so keys are
compared with null-safe equality. The fetch table holds one NPC page polled again
and again, so every per-page reduction here is a partial (map-side) aggregation and
never a window that would put all versions of the hot page into one task. The HTML
column is carried only where a result needs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grimoire.functions.text import absolute_url

PAGE_KEY = ["chronicle", "kind", "page_key"]

RATE_LIMIT_MARKER = "429 Too Many Requests"
INCOMPLETE_BELOW = 5000


def collapse_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, keeping the first row's other columns (for rows delivered twice).

    Written as a grouped first() over a struct rather than dropDuplicates, which Spark
    4.1 mis-plans when the result later feeds an exceptAll.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.groupBy(*keys).agg().select(*keys)
    agg = df.groupBy(*keys).agg(F.first(F.struct(*others)).alias("_row"))
    return agg.select(*keys, "_row.*").select(*df.columns)


def status_label(html: Column | str = "html", min_chars: int = INCOMPLETE_BELOW) -> Column:
    """missing, rate_limited, not_found, incomplete or ok; the HTTP status is not trusted."""
    h = F.col(html) if isinstance(html, str) else html
    return (
        F.when(h.isNull() | (h == ""), F.lit("missing"))
        .when(h.contains(RATE_LIMIT_MARKER), F.lit("rate_limited"))
        .when(h.contains("404") & F.lower(h).contains("not found"), F.lit("not_found"))  # few pages need the slow lower-casing
        .when(F.length(h) < min_chars, F.lit("incomplete"))
        .otherwise(F.lit("ok"))
    )


def with_status(fetches: DataFrame) -> DataFrame:
    """Adds status_label and html_chars; the HTML is read only through these expressions."""
    return fetches.withColumns(
        {
            "status_label": status_label("html"),
            "html_chars": F.coalesce(F.length("html"), F.lit(0)).cast("int"),
        }
    )


def page_status(fetches: DataFrame) -> DataFrame:
    """One row per distinct fetch: a fetch delivered twice is one row."""
    labelled = with_status(fetches).select(
        "fetch_id", "chronicle", "kind", "page_key", "fetched_at", "status_label", "html_chars"
    )
    return collapse_copies(labelled, ["fetch_id"])


def _latest() -> Column:
    """Ordering of the versions of a page: fetched_at, then fetch_id."""
    return F.struct(F.col("fetched_at"), F.col("fetch_id"))


def fetch_facts(fetches: DataFrame) -> DataFrame:
    """Small per-fetch facts (no HTML): keys, time, usable flag."""
    return fetches.select(
        "fetch_id",
        *PAGE_KEY,
        "url",
        "fetched_at",
        (status_label("html") == "ok").alias("usable"),
    )


def current_versions(fetches: DataFrame) -> DataFrame:
    """Per page: the fetch_id of the latest usable fetch and the count of distinct fetches.

    Reduces to one small row per page with a partial aggregation, so a page fetched
    millions of times is combined map-side before the shuffle.
    """
    facts = fetch_facts(fetches)
    per_fetch = facts.groupBy("fetch_id", *PAGE_KEY).agg(
        F.max("usable").alias("usable"), F.max("fetched_at").alias("fetched_at")
    )
    return per_fetch.groupBy(*PAGE_KEY).agg(
        F.max_by(F.col("fetch_id"), F.when(F.col("usable"), _latest())).alias("fetch_id"),
        F.count("*").alias("n_fetches"),
    ).where(F.col("fetch_id").isNotNull())


def current_fetch_rows(fetches: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Rows of the fetch table that are the current version of their page.

    A fetch delivered twice appears twice here; callers that extract from the HTML
    collapse copies after extraction, when rows are small. The join is on fetch_id,
    which has no hot key; adaptive execution broadcasts the version table when its
    measured size is under the broadcast threshold and sort-merges it otherwise.
    """
    versions = versions if versions is not None else current_versions(fetches)
    # Hash the fetch rows by fetch_id once: the join and the later collapse of copies
    # reuse this partitioning, and the CPU-heavy parse that follows is spread evenly
    # (fetch_id has no hot value; adaptive execution sizes the partitions).
    spread = fetches.repartition("fetch_id")
    return spread.join(versions.select("fetch_id", "n_fetches"), "fetch_id", "inner")


def current_pages(fetches: DataFrame) -> DataFrame:
    """The latest usable version of every page, with an absolute url and its fetch count."""
    rows = collapse_copies(current_fetch_rows(fetches), ["fetch_id"])
    return rows.select(
        *PAGE_KEY,
        "fetch_id",
        "fetched_at",
        absolute_url("url").alias("url"),
        "html",
        "n_fetches",
    )


def utc_instant(text: str):
    """A 'YYYY-MM-DD HH:MM[:SS]' text read as a UTC instant, whatever the session time zone."""
    from datetime import datetime, timezone

    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def page_refresh(fetches: DataFrame, cutoff: str = "2026-06-01 00:00:00") -> DataFrame:
    """Prefer the latest usable fresh fetch (stored at or after cutoff), else the latest usable stored one."""
    facts = fetches.select(
        "fetch_id",
        *PAGE_KEY,
        "fetched_at",
        (status_label("html") == "ok").alias("usable"),
        (F.col("stored_at") >= F.lit(utc_instant(cutoff))).alias("fresh"),
    )
    latest = _latest()
    agg = facts.groupBy(*PAGE_KEY).agg(
        F.max_by(latest, F.when(F.col("usable") & F.col("fresh"), latest)).alias("fresh_pick"),
        F.max_by(latest, F.when(F.col("usable") & ~F.col("fresh"), latest)).alias("stored_pick"),
        F.max(F.col("fresh").cast("int")).alias("has_fresh"),
        F.max((F.col("fresh") & F.col("usable")).cast("int")).alias("has_fresh_ok"),
    )
    pick = F.coalesce("fresh_pick", "stored_pick")
    return agg.select(
        *PAGE_KEY,
        F.when(F.col("fresh_pick").isNotNull(), F.lit("fresh"))
        .when(F.col("stored_pick").isNotNull(), F.lit("stored"))
        .otherwise(F.lit("none"))
        .alias("source"),
        pick["fetch_id"].alias("fetch_id"),
        pick["fetched_at"].alias("fetched_at"),
        ((F.col("has_fresh") == 1) & (F.col("has_fresh_ok") == 0)).alias("fresh_failed"),
    )


def page_change_log(fetches: DataFrame) -> DataFrame:
    """Fetch, usable and content-version counts per page, and since when the current content is live.

    Contents are compared by a 256-bit digest, so the HTML never reaches a shuffle.
    """
    facts = fetches.select(
        "fetch_id",
        *PAGE_KEY,
        "fetched_at",
        (status_label("html") == "ok").alias("usable"),
        F.sha2(F.col("html"), 256).alias("digest"),
    )
    facts = collapse_copies(facts, ["fetch_id"])
    latest = _latest()
    per_page = facts.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("n_fetches"),
        F.count(F.when(F.col("usable"), 1)).alias("n_usable"),
        F.count_distinct(F.when(F.col("usable"), F.col("digest"))).alias("n_versions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by(F.col("digest"), F.when(F.col("usable"), latest)).alias("current_digest"),
    ).where(F.col("n_usable") > 0)
    since = facts.where("usable").groupBy(*PAGE_KEY, "digest").agg(
        F.min("fetched_at").alias("current_since")
    )
    joined = per_page.join(
        since,
        [per_page[k].eqNullSafe(since[k]) for k in PAGE_KEY]
        + [per_page["current_digest"] == since["digest"]],
        "left",
    )
    return joined.select(
        *[per_page[k] for k in PAGE_KEY],
        "n_fetches",
        "n_usable",
        "n_versions",
        "first_fetched_at",
        "current_since",
        "last_fetched_at",
    )


def crawl_coverage(fetches: DataFrame) -> DataFrame:
    """Per (chronicle, kind): rows, distinct fetches, pages, usable pages and failure causes."""
    labelled = fetches.select(
        "fetch_id", *PAGE_KEY, status_label("html").alias("status_label")
    )
    per_fetch = labelled.groupBy("chronicle", "kind", "page_key", "fetch_id").agg(
        F.count("*").alias("copies"), F.first("status_label").alias("status_label")
    )
    per_page = per_fetch.groupBy(*PAGE_KEY).agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("fetches"),
        F.max((F.col("status_label") == "ok").cast("int")).alias("usable"),
        *[
            F.count(F.when(F.col("status_label") == lab, 1)).alias(lab)
            for lab in ("rate_limited", "not_found", "incomplete", "missing")
        ],
    )
    return per_page.groupBy("chronicle", "kind").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("fetches").cast("bigint").alias("fetches"),
        F.count("*").alias("pages"),
        F.sum("usable").cast("bigint").alias("usable_pages"),
        *[
            F.sum(lab).cast("bigint").alias(lab)
            for lab in ("rate_limited", "not_found", "incomplete", "missing")
        ],
    )


ENTITY_SEGMENTS = ["item", "npc", "quest", "recipe", "skill", "class"]


def derived_page_key(url: Column | str = "url") -> Column:
    """Path segment after an entity-kind segment, else the lower-case hex MD5 of the url."""
    u = F.col(url) if isinstance(url, str) else url
    path = F.regexp_replace(F.substring_index(F.substring_index(u, "?", 1), "#", 1), r"^[a-zA-Z]+://[^/]*", "")
    kinds = "|".join(ENTITY_SEGMENTS)
    seg = F.regexp_extract(path, rf"(?:^|/)(?:{kinds})/([^/]+)", 1)
    return F.coalesce(F.nullif(seg, F.lit("")), F.md5(F.encode(u, "UTF-8")))


def current_index(fetches: DataFrame) -> DataFrame:
    """Current pages without their HTML: keys, fetch_id, fetched_at and absolute url."""
    facts = collapse_copies(fetch_facts(fetches).where("usable"), ["fetch_id"])
    latest = F.struct(F.col("fetched_at"), F.col("fetch_id"))
    agg = facts.groupBy(*PAGE_KEY).agg(F.max_by(F.struct("fetch_id", "fetched_at", "url"), latest).alias("p"))
    return agg.select(*PAGE_KEY, "p.fetch_id", "p.fetched_at", absolute_url(F.col("p.url")).alias("url"))
