"""Intermediate tables in the shared work folder, and connected groups of linked rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grimoire.session import work_dir


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared work folder and reads it back, so a lost executor repeats no earlier work."""
    return passing_stage(df, name)[0]


def passing_stage(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """Like ``stage``, with a function that removes the written table, to call when no later step reads it.

    The shuffle files behind the table go as soon as it is written, not when the driver next collects its garbage.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)

    def remove() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), remove


def connected_groups(links: DataFrame) -> DataFrame:
    """One row (node, root) for each node of ``links`` (a long, b long); root is the smallest node it is connected to.

    Alternates two steps until nothing changes: every node hands the smallest node around it to its larger
    neighbours, then to its smaller ones. Only minima are gathered, so a node with very many links is no hot spot.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    (pairs, remove), before = passing_stage(pairs, "links"), None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        old = remove
        pairs, remove = passing_stage(small.union(low.select("a", "low")).distinct(), "links")
        old()
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
