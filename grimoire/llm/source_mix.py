"""Mixes document sources so that each one takes a target share of the words.

Words are counted per source, each source gets a target, and target / size is its repetition rate. A
document is emitted floor(rate) times, plus once more with a probability equal to the rate's fraction; the
draw is a hash of seed, id and text, so reruns agree. In a source of few or very unequal documents a few draws decide, so the words that
each of ``DRAWS`` seeds takes are counted in one pass, and every source uses the seed that comes nearest to its target.

Defined results: a null or empty text has size 0; documents without a source form one source, the last in
order; repeated rows are drawn alike; a source without words has target 0 and its documents are not taken;
existing columns named like the added ones are replaced.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from grimoire.llm.staging import stage
from grimoire.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2.0
DRAWS = 48


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks and ASCII line, tab and feed characters."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def in_order(df: DataFrame, *order: Column) -> DataFrame:
    """Adds ``position`` from 0 in the given order, without gathering the rows in one task."""
    spread = stage(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ordered")
    before = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = spread.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(W.partitionBy("_part").orderBy(*order)) - 1
    return spread.withColumn("_own", own).join(starts, "_part").withColumn("position", F.col("_own") + F.col("_start")).drop("_part", "_own", "_start")


def source_targets(
    sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most_repeats: float = MOST_REPEATS
) -> DataFrame:
    """One row per source: source, source_size, target.

    ``sizes`` has source and source_size. Sources in code point order, null last, take the weights in turn and
    share ``share`` of all words by them. A target above ``most_repeats`` times its source's size stops there, and the
    excess is shared among the others by weight until no target is above.
    """
    ranked = in_order(sizes, F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") % len(weights) + 1).cast("int"))
    ranked = stage(ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most_repeats).alias("cap")), "sources")
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0
    for _ in count():
        full = F.col("cap") <= level * F.col("weight")
        capped, free = ranked.agg(
            F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        risen = (total - capped) / free if free else level
        if risen <= level:
            break
        level = risen
    return ranked.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def plan_mix(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """Adds size, source_size, target and copies (how often the mix takes the document)."""
    sized = docs.drop("source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
    plan = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **targets)
    plan = stage(plan.select(F.col("source").alias("_source"), "source_size", "target"), "mix-targets")
    same = F.col("source").eqNullSafe(F.col("_source"))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    own = F.xxhash64("doc_id", "text")
    more = lambda draw: (F.pmod(F.xxhash64(own, draw), F.lit(1 << 40)) / float(1 << 40) < rate - F.floor(rate)).cast("long")
    joined = sized.join(plan, same, "left")
    tried = joined.groupBy("_source").agg(F.first(F.floor(rate) * F.col("source_size") - F.col("target")).alias("over"), *[
        F.sum(F.col("size") * more(F.lit(seed * DRAWS + k))).alias(f"_{k}") for k in range(DRAWS)
    ])
    best = F.array_min(F.array(*[F.struct(F.abs(F.col("over") + F.col(f"_{k}")), F.lit(seed * DRAWS + k).alias("draw")) for k in range(DRAWS)]))
    chosen = stage(tried.select(F.col("_source").alias("_drawn"), best["draw"].alias("_draw")), "mix-draws")
    drawn = joined.join(chosen, F.col("_source").eqNullSafe(F.col("_drawn")), "left")
    return drawn.withColumn("copies", F.floor(rate) + more(F.col("_draw"))).drop("_source", "_drawn", "_draw")


def mix_sources(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The mix itself: every document as often as it is taken, with ``copy`` counting from 1. Other columns stay as they are."""
    rows = docs.select("doc_id", "text", "source", F.struct(*[c for c in docs.columns if c != "copy"]).alias("row"))
    planned = plan_mix(rows, seed, **targets).filter("copies > 0")
    return planned.select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of each document, beside its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
