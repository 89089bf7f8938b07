"""Compaction of the page sync's log: between batches, after a stop halfway, and with late and repeated fetches."""

from __future__ import annotations

import os

import pytest
from conftest import FETCH_SCHEMA, fetch
from test_store import rows_of

from grimoire.operators.pages import current_pages
from grimoire.streaming import incremental, page_log


class Feed:
    """A fetch table that grows by one file at a time, with the sync that reads it."""

    def __init__(self, spark, folder):
        self.spark, self.source, self.root, self.rows = spark, f"{folder}/in", f"{folder}/store", []

    def add(self, rows, schema=FETCH_SCHEMA):
        self.rows += rows
        self.schema = schema
        self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{self.source}/wiki_pages-{len(self.rows)}.parquet")
        incremental.run_page_sync(incremental.fetch_stream(self.spark, self.source), self.root, f"{self.root}/_checkpoint")

    def is_right(self):
        want = rows_of(current_pages(self.spark.createDataFrame(self.rows, self.schema)).collect())
        return rows_of(page_log.read_pages_of(self.spark, self.root).collect()) == want


def test_late_repeated_and_failed_fetches_around_compactions(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    first = fetch(1, "npc", "a", "/npc/1-a", "one", day=5, chronicle=None)
    feed.add([first, fetch(2, "npc", "b", "/npc/2-b", None, chronicle=None), fetch(3, "item", "a", "/item/1-a/lu4", "x", day=3)])
    assert page_log.compact(spark, feed.root) and feed.is_right()
    assert not page_log.compact(spark, feed.root)  # nothing new
    feed.add([
        first,                                                                  # delivered again
        fetch(4, "npc", "a", "/npc/1-a", "older", day=2, chronicle=None),       # late
        fetch(5, "npc", "b", "/npc/2-b", "at last", day=2, chronicle=None),     # usable after a failure
        fetch(6, "item", "a", "/item/1-a/lu4", "newer", day=4),
        fetch(7, "item", "a", "/item/1-a/lu4", None, day=9),
        fetch(8, "item", "a", "/item/1-a/x", "other", chronicle=""),            # an empty chronicle isn't a missing one
        fetch(9, "item", "a", "/item/1-a/x", "none", chronicle=None),
    ])
    assert feed.is_right()
    assert page_log.compact(spark, feed.root) and feed.is_right()
    feed.add([first, fetch(10, "npc", "b", "/npc/2-b", "late", day=1, chronicle=None)])
    assert feed.is_right() and page_log.compact(spark, feed.root) and feed.is_right()
    counts = {(r.chronicle, r.kind, r.page_key): r.n_fetches for r in page_log.read_pages_of(spark, feed.root).collect()}
    assert counts == {(None, "npc", "a"): 2, (None, "npc", "b"): 3, ("lu4", "item", "a"): 3, ("", "item", "a"): 1, (None, "item", "a"): 1}


def test_a_compaction_stopped_halfway_loses_and_doubles_nothing(spark, tmp_path, monkeypatch):
    feed = Feed(spark, tmp_path)
    feed.add([fetch(k, "npc", str(k % 4), f"/npc/{k % 4}-x", f"v{k}", day=1 + k) for k in range(8)])

    def stop(*args):
        raise RuntimeError("stopped")

    for again in range(2):
        with monkeypatch.context() as m:
            m.setattr(page_log, "write_commit", stop)
            with pytest.raises(RuntimeError, match="stopped"):
                page_log.compact(spark, feed.root)
        assert feed.is_right()
        assert page_log.compact(spark, feed.root) and feed.is_right()
        feed.add([fetch(20 + again, "npc", "0", "/npc/0-x", "later", day=20 + again)])


def test_an_unfinished_batch_stays_in_the_log(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.add([fetch(1, "npc", "a", "/npc/1-a", "one")])
    feed.add([fetch(2, "npc", "b", "/npc/2-b", "two")])
    [stream] = os.listdir(f"{feed.root}/log")
    [attempt] = os.listdir(f"{feed.root}/log/{stream}/batch_id=1")
    done = f"{feed.root}/log/{stream}/batch_id=1/{attempt}/_SUCCESS"
    os.rename(done, f"{done}-later")  # as if the second batch were still being written
    assert page_log.compact(spark, feed.root)
    assert list(page_log.last_commit(spark, feed.root).upto.values()) == [0] and feed.is_right()
    os.rename(f"{done}-later", done)
    assert page_log.compact(spark, feed.root) and feed.is_right()


def test_compacted_entries_are_not_opened_again(spark, sf_odd, tmp_path):
    root = str(tmp_path / "store")
    got = rows_of(incremental.page_store_compaction(spark, sf_odd, root).collect())
    assert got == rows_of(current_pages(spark.read.parquet(f"{sf_odd}/wiki_pages.parquet")).collect())
    commit = page_log.last_commit(spark, root)
    assert page_log.log_after(spark, root, commit).count() == 0
    scans = page_log.read_pages_of(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "batch_id" in scans and "PartitionFilters" in scans
    folders = [f for f in os.listdir(f"{root}/{commit.snapshot}/pages") if f.startswith("in_chronicle=")]
    pages = spark.read.parquet(f"{root}/{commit.snapshot}/pages")
    assert len(folders) == pages.select("chronicle").distinct().count()
    assert pages.count() == pages.select("chronicle", "kind", "page_key").distinct().count()
