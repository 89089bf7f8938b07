"""How the stats of items and NPCs changed over all stored fetches.

A page that is fetched again and again mostly has the same content, so equal contents are parsed once, and the fetches of a page are
first drawn together into runs of equal content. Only these runs are then spread into stats. No step gathers all fetches of a page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.operators.extract import read_pages
from grimoire.operators.ordering import value_runs, with_next
from grimoire.operators.pages import PAGE_KEY, collapse_copies, status_label
from grimoire.plans import items, npcs
from grimoire.sources.tables import wiki_pages

ENTITIES = {"item": (items.stats_rows, "item_id"), "npc": (npcs.stats_rows, "npc_id")}


def content_stats(fetches: DataFrame, contents: DataFrame) -> DataFrame:
    """kind, digest, stat and value (num, text) of each content; of a repeated stat the last one counts."""
    chosen = contents.groupBy("kind", "digest").agg(F.min("fetch_id").alias("fetch_id"))
    pages = fetches.join(chosen.select("fetch_id", "digest"), "fetch_id")
    found = []
    for kind, (stats, entity_id) in ENTITIES.items():
        # The stats readers name rows by page key; here the key is the content itself.
        docs = read_pages(pages.where(F.col("kind") == kind).withColumn("page_key", F.col("digest")), kind)
        rows = stats(docs.withColumns({"chronicle": F.lit(None).cast("string"), entity_id: F.lit(None).cast("bigint")}))
        value = F.struct("num", F.when(F.col("num").isNull(), F.col("text")).alias("text"))
        rows = rows.select(F.lit(kind).alias("kind"), F.col("page_key").alias("digest"), F.coalesce("key", F.nullif("raw_label", F.lit(""))).alias("stat"), "ord", "part", value.alias("value"))
        found.append(rows.where("stat is not null").groupBy("kind", "digest", "stat").agg(F.max_by("value", F.struct("ord", "part")).alias("value")))
    return found[0].unionByName(found[1])


def stat_changes(fetches: DataFrame) -> DataFrame:
    """One row per unbroken run of usable fetches of a page with the same value of a stat."""
    fetches = fetches.where(F.col("kind").isin(*ENTITIES))
    usable = fetches.where(status_label("html") == "ok")
    facts = collapse_copies(usable.select("fetch_id", *PAGE_KEY, "fetched_at", F.sha2("html", 256).alias("digest")), ["fetch_id"])
    page = F.struct(F.col("chronicle").isNull().alias("none"), F.coalesce("chronicle", F.lit("")).alias("chronicle"), "kind", "page_key")
    visits = facts.select(page.alias("page"), F.struct("fetched_at", "fetch_id").alias("at"), F.col("digest").alias("value"), F.lit(1).cast("bigint").alias("n"))
    contents = value_runs(with_next(visits, "page", "at"), "page")

    stats = content_stats(usable, facts)
    spread = contents.join(stats.withColumnRenamed("value", "held"), (F.col("page.kind") == F.col("kind")) & (F.col("value") == F.col("digest")))
    spread = spread.select(F.struct("page", "stat").alias("page_stat"), F.col("held").alias("value"), "at", "next", "n")
    runs = value_runs(spread, "page_stat")
    of = lambda name: F.col(f"page_stat.page.{name}")
    return runs.select(
        F.when(~of("none"), of("chronicle")).alias("chronicle"), of("kind").alias("kind"), of("page_key").alias("page_key"),
        F.col("page_stat.stat").alias("stat"), F.col("at.fetch_id").alias("first_fetch_id"), F.col("value.num").alias("num"),
        F.col("value.text").alias("text"), F.col("at.fetched_at").alias("valid_from"), F.col("next.fetched_at").alias("valid_to"),
        F.col("n").alias("n_fetches"),
    )


def stat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a stat of an item or NPC had, with the time it held."""
    return stat_changes(wiki_pages(spark, data_dir))
