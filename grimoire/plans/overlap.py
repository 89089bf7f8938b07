"""How many items the checkpoint shards of earlier runs share, from one small stored summary per shard.

The summary of a shard is its number of items and the smallest hashes of their ids. Hashes are the same everywhere, so the smallest
hashes of two shards together are a fair sample of all their items, and the share of it that both hold estimates the overlap.
Up to ``KEPT`` items a summary holds every id, which makes the numbers exact. A new shard is compared through the stored summaries alone.

Shards are paired through the hashes they have in common, so shards without a common sampled item never meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grimoire.functions.text import utrim
from grimoire.plans.crawl import checkpoint_shard_scan
from grimoire.session import new_run_dir, path_exists

KEPT = 8192  # hashes per shard; the error of an estimate is about 1 / sqrt(KEPT) of all items of two shards
SUMMARY = "path string, items bigint, hashes array<bigint>"


def shard_summaries(rows: DataFrame, kept: int = KEPT) -> DataFrame:
    """path, items and the smallest hashes of each shard's item ids. Rows of a large shard are reduced where they lie first."""
    ids = rows.select("path", utrim("item_id").alias("item")).where("item != ''").distinct()
    hashed = ids.withColumn("hash", F.xxhash64("item"))
    counts = hashed.groupBy("path").agg(F.count("*").alias("items"))
    rank = F.row_number().over(Window.partitionBy("path").orderBy("hash"))
    lowest = hashed.withColumn("rank", rank).where(F.col("rank") <= kept)
    return counts.join(lowest.groupBy("path").agg(F.sort_array(F.collect_list("hash")).alias("hashes")), "path").select("path", "items", "hashes")


def add_summaries(rows: DataFrame, store: str, kept: int = KEPT) -> None:
    """Adds the summaries of shards that the store doesn't hold yet."""
    spark = rows.sparkSession
    if path_exists(spark, f"{store}/*.parquet"):
        rows = rows.join(spark.read.schema(SUMMARY).parquet(store).select("path"), "path", "left_anti")
    shard_summaries(rows, kept).write.mode("append").parquet(store)


def overlaps(summaries: DataFrame, kept: int = KEPT) -> DataFrame:
    """path_a, path_b, items_a, items_b and shared for all pairs of shards with a common item."""
    held = summaries.select("path", F.explode("hashes").alias("hash"))
    a, b = held.toDF("path_a", "hash"), held.toDF("path_b", "hash")
    pairs = a.join(b, "hash").where("path_a < path_b").groupBy("path_a", "path_b").count()
    pairs = pairs.join(summaries.toDF("path_a", "items_a", "hashes_a"), "path_a").join(summaries.toDF("path_b", "items_b", "hashes_b"), "path_b")
    exact = (F.col("items_a") <= kept) & (F.col("items_b") <= kept)
    # The smallest hashes of both together; each summary is complete up to its own largest hash.
    sample = F.slice(F.array_sort(F.array_union("hashes_a", "hashes_b")), 1, kept)
    common = F.size(F.array_intersect(sample, F.array_intersect("hashes_a", "hashes_b")))
    share = common / F.size(sample)
    # shared = share * all, and all = items_a + items_b - shared
    estimate = F.round((F.col("items_a") + F.col("items_b")) * share / (1 + share)).cast("bigint")
    shared = F.when(exact, F.col("count")).otherwise(F.least(estimate, "items_a", "items_b"))
    return pairs.select("path_a", "path_b", "items_a", "items_b", shared.alias("shared")).where("shared > 0")


def shard_overlap(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Brings the stored summaries up to date with the checkpoint shards and compares them."""
    store = store or new_run_dir(spark, "shard-summaries")
    add_summaries(checkpoint_shard_scan(spark, data_dir), store)
    return overlaps(spark.read.schema(SUMMARY).parquet(store))
