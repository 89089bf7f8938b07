"""The incremental record store against the batch jobs, its change feed, and batches that run again."""

from __future__ import annotations

import json
from collections import Counter

from conftest import FETCH_SCHEMA, fetch
from pyspark.sql import functions as F

from grimoire.streaming import incremental, records


def parsed(rows) -> Counter:
    return Counter((r.dataset, json.dumps(json.loads(r.record), sort_keys=True)) for r in rows)


def test_store_equals_the_batch_jobs(spark, sf_small, tmp_path):
    """The fetch table arrives in two parts; the job starts anew for each."""
    pages = spark.read.parquet(f"{sf_small}/wiki_pages.parquet")
    middle = pages.selectExpr("percentile_approx(stored_at, 0.6)").first()[0]
    for k, part in enumerate((pages.where(F.col("stored_at") <= middle), pages.where(F.col("stored_at") > middle))):
        part.coalesce(1).write.parquet(f"{tmp_path}/in/wiki_pages-{k}.parquet")
        records.run_record_sync(incremental.fetch_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/store", f"{tmp_path}/ckpt")
    got = records.read_records(spark, f"{tmp_path}/store").collect()
    want: Counter = Counter()
    for name, job in records.DATASETS.items():
        rows = job(spark, sf_small)
        rows = rows.select(F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("record")).collect()
        want += Counter((name, json.dumps(json.loads(r.record), sort_keys=True)) for r in rows)
    assert parsed(got) == want and len({name for name, _ in want}) > 20
    for r in got:
        record = json.loads(r.record)
        assert record.get("page_key", r.page_key) == r.page_key and record["chronicle"] == r.chronicle
    feed: Counter = Counter()
    for r in records.read_changes(spark, f"{tmp_path}/store").collect():
        feed[tuple(r[c] for c in records.RECORD)] += r.added
    assert {k: n for k, n in feed.items() if n} == Counter(tuple(r) for r in got)


def test_only_real_changes_are_passed_on(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(records, "DATASETS", {k: records.DATASETS[k] for k in ("item_stats", "page_links")})
    monkeypatch.setattr(records, "FAMILIES", ["generic", "item"])
    page = lambda atk: f"<div id='result-stats'><table><tr><td>P. Atk.</td><td>{atk}</td></tr><tr><td>Weight</td><td>7</td></tr></table></div>"
    first = fetch(1, "item", "a", "/item/1-a/lu4", page(10), day=5)
    batches = [
        [first],
        [first, fetch(2, "item", "a", "/item/1-a/lu4", page(99), day=2), fetch(3, "item", "a", "/item/1-a/lu4", None, day=8)],  # copy, late, failed
        [fetch(4, "item", "a", "/item/1-a/lu4", page(10), day=9)],   # newer, same records
        [fetch(5, "item", "a", "/item/1-a/lu4", page(11), day=10)],
    ]
    root = str(tmp_path)
    for n, rows in enumerate(batches):
        for _ in range(2):  # every batch runs again
            records.apply_batch(spark.createDataFrame(rows, FETCH_SCHEMA), root, n)
    feed = sorted((r.batch_id, json.loads(r.record)["num"], r.added) for r in records.read_changes(spark, root).collect())
    assert feed == [(0, 7.0, 1), (0, 10.0, 1), (3, 10.0, -1), (3, 11.0, 1)]
    assert sorted(json.loads(r.record)["num"] for r in records.read_records(spark, root).collect()) == [7.0, 11.0]


def test_a_backlog_of_files_is_one_batch(spark, tmp_path):
    spark.range(100).repartition(5).write.parquet(f"{tmp_path}/in/wiki_pages.parquet")
    seen = []
    writer = incremental.fetch_stream(spark, f"{tmp_path}/in").writeStream.foreachBatch(lambda batch, n: seen.append(batch.count()))
    writer.option("checkpointLocation", f"{tmp_path}/ckpt").trigger(availableNow=True).start().awaitTermination()
    assert seen == [100]
