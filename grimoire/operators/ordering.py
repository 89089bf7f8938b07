"""Order-dependent steps that never gather one key, or the whole table, in one task.

The rows are cut into slices by a range partitioning on key and order, so a key with very many rows spans several slices. Each
step works inside the slices first; then a small table with one row per key and slice carries over what crosses an edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grimoire.session import new_run_dir


def sliced(df: DataFrame, *order: str) -> DataFrame:
    """Adds ``slice``: rows of a lower slice come first in the given order. Written out, so that a repeated task finds the same slices."""
    folder = new_run_dir(df.sparkSession, "slices")
    df.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def summed_before(df: DataFrame, amount: str, order: str) -> DataFrame:
    """Adds ``before``, the sum of ``amount`` over all rows that come earlier. Only one number per slice is summed up in one place."""
    rows = sliced(df, order)
    earlier = lambda w: F.coalesce(F.sum(amount).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = rows.groupBy("slice").agg(F.sum(amount).alias(amount)).select("slice", earlier(Window.orderBy("slice")).alias("start"))
    inside = rows.withColumn("inside", earlier(Window.partitionBy("slice").orderBy(order)))
    return inside.join(starts, "slice").withColumn("before", F.col("start") + F.col("inside")).drop("slice", "start", "inside")


def with_next(df: DataFrame, key: str, at: str) -> DataFrame:
    """Adds ``next``: the ``at`` of the following row with the same key, NULL for the last. ``key`` and ``at`` aren't NULL."""
    rows = sliced(df, key, at)
    inside = F.lead(at).over(Window.partitionBy("slice", key).orderBy(at))
    edges = rows.groupBy("slice", key).agg(F.min(at).alias("edge"))
    edges = edges.withColumn("edge", F.lead("edge").over(Window.partitionBy(key).orderBy("slice"))).where("edge is not null")
    return rows.withColumn("next", inside).join(edges, ["slice", key], "left").withColumn("next", F.coalesce("next", "edge")).drop("slice", "edge")


def value_runs(df: DataFrame, key: str) -> DataFrame:
    """Unbroken runs of rows with an equal ``value``.

    Takes key, value, at (orders the rows of a key), next (the ``at`` that follows directly, NULL for none) and n. A row goes on with the
    run before it if the values are equal and that run's ``next`` is the row's ``at``. Gives one row per run: key, value, at (of
    its first row), next (of its last) and the sum of n.
    """
    rows = sliced(df.select(key, "value", "at", "next", "n"), key, "at")
    own = Window.partitionBy("slice", key).orderBy("at")
    same = F.lag(F.struct("value", "next")).over(own) == F.struct("value", "at")
    rows = rows.withColumn("starts", F.when(~F.coalesce(same, F.lit(False)), F.col("at")))
    rows = rows.withColumn("head", F.last("starts", ignorenulls=True).over(own.rowsBetween(Window.unboundedPreceding, 0)))
    parts = rows.groupBy("slice", key, "head").agg(F.first("value").alias("value"), F.max_by(F.struct("next"), "at")["next"].alias("next"), F.sum("n").alias("n"))

    # A slice's first run may belong to the last run of the slice before, which may itself have begun earlier.
    edges = parts.groupBy("slice", key).agg(
        F.min("head").alias("head"), F.max("head").alias("last_head"),
        F.min_by(F.struct("value", "head"), "head").alias("first_run"), F.max_by(F.struct("value", "next"), "head").alias("last_run"),
    )
    slices = Window.partitionBy(key).orderBy("slice")
    edges = edges.withColumn("joined", F.coalesce(F.lag("last_run").over(slices) == F.col("first_run"), F.lit(False)))
    begun = F.when(~F.col("joined") | (F.col("head") != F.col("last_head")), F.col("last_head"))
    edges = edges.withColumn("earlier", F.last(begun, ignorenulls=True).over(slices.rowsBetween(Window.unboundedPreceding, -1)))
    moved = edges.where("joined").select("slice", key, "head", "earlier")
    runs = parts.join(moved, ["slice", key, "head"], "left").withColumn("start", F.coalesce("earlier", "head"))
    return runs.groupBy(key, "start").agg(
        F.first("value").alias("value"), F.max_by(F.struct("next"), "head")["next"].alias("next"), F.sum("n").alias("n")
    ).withColumnRenamed("start", "at")
