"""Incremental page-store and NPC-drop jobs over the fetch table read as a stream.

Each micro-batch appends what it saw to a log under ``batch_id=<n>/attempt=<id>``; a
batch that is replayed after a restart adds the same rows again, and readers collapse
copies by fetch id, so nothing is doubled and no file is rewritten. The current state is read from the log with a
keep-latest per page (by fetched_at, then fetch_id), so a row that arrives late with an
older fetched_at never replaces a newer version and a repeated delivery changes
nothing. Stream progress lives in the checkpoint folder, so a restarted job continues
with the rows it has not processed yet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.functions.text import absolute_url
from grimoire.operators.pages import PAGE_KEY, collapse_copies, status_label
from grimoire.sources.tables import WIKI_PAGES
from grimoire.streaming import page_log
from grimoire.streaming.page_log import write_batch

FACT_COLS = ["fetch_id", "chronicle", "kind", "page_key", "url", "fetched_at", "stored_at", "usable"]
BATCH_SIZE = 16 << 30  # bytes of stored files


def fetch_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The fetch table as a file stream (new Parquet files in the folder become new rows).

    A micro-batch takes new files up to ``BATCH_SIZE``, as each has a fixed cost; ``max_files`` limits their number instead.
    """
    from grimoire.sources.tables import tune_for_wide_rows

    tune_for_wide_rows(spark)
    files = os.path.join(data_dir, f"{WIKI_PAGES}*.parquet")  # single files, or folders of them
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_SIZE)
    return spark.readStream.schema(spark.read.parquet(files).schema).option(*limit).parquet(files)


def _facts(batch: DataFrame, *more: str) -> DataFrame:
    """What is known of each fetch, with ``more`` of its columns."""
    return collapse_copies(batch.select(*FACT_COLS[:-1], (status_label("html") == "ok").alias("usable"), *more), ["fetch_id"])


def newest_usable(facts: DataFrame) -> DataFrame:
    """fetch_id of the newest usable fetch of every page."""
    best = facts.where("usable").groupBy(*PAGE_KEY).agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
    return best.select("fetch_id")


def run_page_sync(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start (and with available_now, finish) the page-store sync over a fetch stream."""
    log = page_log.stream_log(root, checkpoint)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        facts = _facts(batch, "html")
        # Keep HTML only for usable fetches; the others only count towards n_fetches.
        facts = facts.withColumn("html", F.when(F.col("usable"), F.col("html")))
        write_batch(facts, log, batch_id)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def page_store_incremental_sync(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep a page store current from the fetch table read as a stream; returns the store."""
    from grimoire.session import new_run_dir

    root = root or new_run_dir(spark, "page-sync")
    run_page_sync(fetch_stream(spark, data_dir), root, os.path.join(root, "_checkpoint"))
    return page_log.read_pages_of(spark, root)


def page_store_compaction(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Sync the page store, fold its log into one snapshot per chronicle and kind, and return the compacted store."""
    from grimoire.session import new_run_dir

    root = root or new_run_dir(spark, "page-compaction")
    run_page_sync(fetch_stream(spark, data_dir), root, os.path.join(root, "_checkpoint"))
    page_log.compact(spark, root)
    return page_log.read_pages_of(spark, root)


def run_npc_drops_sync(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start the incremental NPC-drop extraction over a fetch stream.

    Of the versions of a page in one batch only the newest usable one can ever be current, so only that one is read.
    """
    from grimoire.operators.extract import read_pages
    from grimoire.plans.npcs import drops_rows, npc_id_of

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        npc = batch.where(F.col("kind") == "npc")
        seen = write_batch(_facts(npc), os.path.join(root, "fetches"), batch_id)
        newest = npc.repartition("fetch_id").join(newest_usable(seen), "fetch_id")
        docs = collapse_copies(read_pages(newest, "npc"), ["fetch_id"]).withColumn("url", absolute_url("url"))
        docs = docs.withColumn("npc_id", npc_id_of("url"))
        rows = drops_rows(docs.select("fetch_id", "chronicle", "page_key", "npc_id", "doc").withColumnRenamed("fetch_id", "_fid"))
        write_batch(rows, os.path.join(root, "drops"), batch_id)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_npc_drops_log(spark: SparkSession, root: str) -> DataFrame:
    """NPC drops of the current version of every NPC page seen so far."""
    facts = collapse_copies(spark.read.parquet(os.path.join(root, "fetches")).drop("batch_id", "attempt"), ["fetch_id"])
    drops = collapse_copies(spark.read.parquet(os.path.join(root, "drops")).drop("batch_id", "attempt"), ["_fid", "source", "ord"])
    out = drops.join(newest_usable(facts).withColumnRenamed("fetch_id", "_fid"), "_fid")
    return out.select(
        "chronicle", "page_key", "npc_id", "source", "ord", "id", "name", "grade", "url", "icon",
        "amount_raw", "amount_num", "chance_raw", "chance_num", "group_chance",
    )


def incremental_npc_drops(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """NPC drops extracted incrementally as pages arrive; returns the drops of current pages."""
    from grimoire.session import new_run_dir

    root = root or new_run_dir(spark, "npc-drops")
    run_npc_drops_sync(fetch_stream(spark, data_dir), root, os.path.join(root, "_checkpoint"))
    return read_npc_drops_log(spark, root)
