"""The log that the page sync writes, and its compaction into snapshots.

    log/stream=<s>/batch_id=<n>/attempt=<id>   what each micro-batch saw
    snapshots/<id>/pages                       every page once, in a folder per chronicle and kind
    snapshots/<id>/fetches                     the ids of all fetches counted so far
    commits                                    one small file per compaction: the snapshot, and up to which batch of each stream it holds the log

The store is the snapshot of the latest commit and the log entries after it; entries before it aren't opened any more. A
compaction writes its snapshot first and its commit last, as a single file. If it stops in between, nothing points to what it wrote,
and the next one starts anew. A batch that is replayed holds the same rows, so a replay of a compacted one is left out as well.

The snapshot also keeps pages that no fetch has delivered yet, as a count without content, and the ids of all fetches, so that a
fetch which arrives again, or a first usable one after many failures, is counted rightly at any time.

Reading a store moves the HTML of new log entries only: the snapshot is joined in place to what the log adds to each page.
"""

from __future__ import annotations

import os
import uuid
from hashlib import md5

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from grimoire.functions.text import absolute_url
from grimoire.operators.pages import PAGE_KEY, collapse_copies
from grimoire.session import path_exists
from grimoire.sources.tables import tune_for_wide_rows

PAGE_SCHEMA = "chronicle string, kind string, page_key string, fetch_id bigint, fetched_at timestamp, url string, html string, n_fetches bigint"
COMMIT_SCHEMA = "generation bigint, snapshot string, upto map<string,bigint>"


def stream_log(root: str, checkpoint: str) -> str:
    """The log folder of the stream that keeps its progress in ``checkpoint``, whose batches are numbered there."""
    return os.path.join(root, "log", "stream=s" + md5(checkpoint.encode()).hexdigest()[:12])


def write_batch(df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write one micro-batch to a new attempt folder and return what was written; a replayed batch adds an identical
    attempt, which the readers collapse, so nothing is ever rewritten or removed."""
    path = os.path.join(folder, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def last_commit(spark: SparkSession, root: str) -> Row | None:
    """The latest compaction of the store, None if there was none."""
    folder = os.path.join(root, "commits")
    if not path_exists(spark, f"{folder}/*.parquet"):
        return None
    return spark.read.schema(COMMIT_SCHEMA).parquet(folder).orderBy(F.desc("generation"), "snapshot").first()


def _entries(spark: SparkSession, root: str) -> DataFrame:
    tune_for_wide_rows(spark)
    return spark.read.parquet(os.path.join(root, "log"))


def log_after(spark: SparkSession, root: str, commit: Row | None) -> DataFrame:
    """The log entries that the snapshot of ``commit`` doesn't hold. The condition names folders only, so older files aren't opened."""
    log = _entries(spark, root)
    for stream, batch in (commit.upto if commit else {}).items():
        log = log.where(~((F.col("stream") == stream) & (F.col("batch_id") <= batch)))
    return log


def finished_batches(spark: SparkSession, root: str) -> dict[str, int]:
    """The last batch of each stream that is in the log as a whole. Only a stream's newest batch can be unfinished."""
    last = _entries(spark, root).groupBy("stream").agg(F.max("batch_id").alias("batch")).collect()
    whole = lambda r: path_exists(spark, os.path.join(root, "log", f"stream={r.stream}", f"batch_id={r.batch}", "attempt=*", "_SUCCESS"))
    return {r.stream: r.batch if whole(r) else r.batch - 1 for r in last}


def _same_page(a: DataFrame, b: DataFrame) -> Column:
    return a["chronicle"].eqNullSafe(b["chronicle"]) & (a["kind"] == b["kind"]) & (a["page_key"] == b["page_key"])


def _snapshot(spark: SparkSession, root: str, commit: Row | None) -> tuple[DataFrame, DataFrame]:
    """Pages and counted fetches of a commit."""
    if commit is None:
        return spark.createDataFrame([], PAGE_SCHEMA), spark.createDataFrame([], "fetch_id bigint")
    folder = os.path.join(root, commit.snapshot)
    pages = spark.read.schema(f"{PAGE_SCHEMA}, in_chronicle string, in_kind string").parquet(f"{folder}/pages")
    return pages.drop("in_chronicle", "in_kind"), spark.read.schema("fetch_id bigint").parquet(f"{folder}/fetches")


def _new_fetches(log: DataFrame, counted: DataFrame) -> DataFrame:
    """The fetches of the log that aren't counted yet, once each and without their HTML."""
    facts = collapse_copies(log.select("fetch_id", *PAGE_KEY, "fetched_at", "usable"), ["fetch_id"])
    known = counted.join(facts.select("fetch_id"), "fetch_id").distinct()
    return facts.join(known, "fetch_id", "left_anti")


def all_pages(log: DataFrame, pages: DataFrame, counted: DataFrame) -> DataFrame:
    """Snapshot pages with what the log adds; pages without any usable fetch have no fetch_id."""
    added = _new_fetches(log, counted).groupBy(*PAGE_KEY).agg(
        F.max(F.when(F.col("usable"), F.struct("fetched_at", "fetch_id"))).alias("newest"), F.count("*").alias("more")
    )
    own = F.when(F.col("fetch_id").isNotNull(), F.struct("fetched_at", "fetch_id"))
    newer = F.col("newest").isNotNull() & (F.col("own").isNull() | (F.col("newest") > F.col("own")))

    stored = pages.withColumn("own", own)
    kept = stored.join(added, _same_page(stored, added), "left").where(~newer)
    kept = kept.select(*[stored[c] for c in (*PAGE_KEY, "fetch_id", "fetched_at", "url", "html")], (F.col("n_fetches") + F.coalesce("more", F.lit(0))).alias("n_fetches"))

    before = pages.select(*PAGE_KEY, "n_fetches", own.alias("own"))
    changed = added.join(before, _same_page(added, before), "left").where(newer | F.col("n_fetches").isNull())
    changed = changed.select(*[added[c] for c in PAGE_KEY], "newest.*", (F.col("more") + F.coalesce("n_fetches", F.lit(0))).alias("n_fetches"))
    found = changed.where("fetch_id is not null").select("fetch_id", "n_fetches")
    fresh = collapse_copies(log.join(found, "fetch_id").select(*PAGE_KEY, "fetch_id", "fetched_at", absolute_url("url").alias("url"), "html", "n_fetches"), ["fetch_id"])
    failed = changed.where("fetch_id is null").withColumns({"url": F.lit(None).cast("string"), "html": F.lit(None).cast("string")})
    return kept.unionByName(fresh).unionByName(failed)


def read_pages_of(spark: SparkSession, root: str) -> DataFrame:
    """The current pages held by a synced store: latest usable version per page."""
    commit = last_commit(spark, root)
    return all_pages(log_after(spark, root, commit), *_snapshot(spark, root, commit)).where("fetch_id is not null")


def write_commit(spark: SparkSession, root: str, generation: int, snapshot: str, upto: dict[str, int]) -> None:
    """Makes a finished snapshot the current one. A single file appears as a whole or not at all."""
    spark.createDataFrame([(generation, snapshot, upto)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, "commits"))


def compact(spark: SparkSession, root: str) -> bool:
    """Fold the log into a new snapshot; False if there was nothing to fold.

    May run between any two batches, and while the sync goes on. One compaction of a store runs at a time.
    """
    commit, upto = last_commit(spark, root), finished_batches(spark, root)
    if commit and upto == commit.upto:
        return False
    log = log_after(spark, root, commit)
    finished = F.lit(False)
    for stream, batch in upto.items():
        finished = finished | ((F.col("stream") == stream) & (F.col("batch_id") <= batch))
    log = log.where(finished)
    pages, counted = _snapshot(spark, root, commit)
    snapshot = f"snapshots/{uuid.uuid4().hex}"
    merged = all_pages(log, pages, counted).repartitionByRange("chronicle", "kind", "page_key")
    folders = merged.withColumns({"in_chronicle": F.col("chronicle"), "in_kind": F.col("kind")})
    folders.write.partitionBy("in_chronicle", "in_kind").parquet(os.path.join(root, snapshot, "pages"))
    counted.union(_new_fetches(log, counted).select("fetch_id")).write.parquet(os.path.join(root, snapshot, "fetches"))
    write_commit(spark, root, commit.generation + 1 if commit else 1, snapshot, upto)
    return True
