"""Shard overlap: exact for small shards, measured error for large ones, and shards added later."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from grimoire.plans import crawl, overlap


def exact(rows) -> dict:
    items: dict[str, set] = {}
    for path, item in rows:
        if item and item.strip():
            items.setdefault(path, set()).add(item.strip())
    pairs = ((a, b, len(items[a]), len(items[b]), len(items[a] & items[b])) for a, b in combinations(sorted(items), 2))
    return {p[:2]: p[2:] for p in pairs if p[4]}


def test_small_shards_are_exact(spark, sf_odd):
    rows = crawl.checkpoint_shard_scan(spark, sf_odd).select("path", "item_id").collect()
    got = {(r.path_a, r.path_b): (r.items_a, r.items_b, r.shared) for r in overlap.shard_overlap(spark, sf_odd).collect()}
    assert got == exact(rows) and got


def test_large_shards_stay_within_the_error(spark):
    # Made-up shards of 1,000 to 60,000 items with different overlaps.
    spans = {"a": (0, 60_000), "b": (30_000, 70_000), "c": (59_000, 60_000), "d": (0, 20_000), "e": (69_900, 90_000), "f": (200_000, 200_500)}
    rows = [spark.range(lo, hi).select(F.lit(p).alias("path"), F.concat(F.lit(" "), F.col("id").cast("string")).alias("item_id")) for p, (lo, hi) in spans.items()]
    table = rows[0]
    for more in rows[1:]:
        table = table.union(more)
    got = {(r.path_a, r.path_b): (r.items_a, r.items_b, r.shared) for r in overlap.overlaps(overlap.shard_summaries(table)).collect()}
    for a, b in combinations(sorted(spans), 2):
        (p, q), (r, s) = spans[a], spans[b]
        shared = max(0, min(q, s) - max(p, r))
        every = q - p + s - r - shared
        own = got.get((a, b), (q - p, s - r, 0))
        assert own[:2] == (q - p, s - r) and abs(own[2] - shared) <= 0.05 * every, (a, b, own, shared)
    assert not any("f" in pair for pair in got)


def test_new_shards_use_the_stored_summaries(spark, tmp_path):
    store, schema = f"{tmp_path}/store", "path string, item_id string"
    first = [("a", "1"), ("a", "2"), ("a", "2"), ("a", None), ("a", " "), ("b", " 2"), ("b", "3")]
    overlap.add_summaries(spark.createDataFrame(first, schema), store)
    # Shard a is gone; only its summary is left.
    overlap.add_summaries(spark.createDataFrame([("b", "ignored"), ("c", "1"), ("c", "3")], schema), store)
    got = sorted(map(tuple, overlap.overlaps(spark.read.schema(overlap.SUMMARY).parquet(store)).collect()))
    assert got == [("a", "b", 2, 2, 1), ("a", "c", 2, 2, 1), ("b", "c", 2, 2, 1)]
