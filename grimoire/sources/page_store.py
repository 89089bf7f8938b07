"""The page store: current pages kept as Parquet partitioned by chronicle and kind.

Later runs read it instead of fetching again. Each write adds a new ``run=<id>``
snapshot folder under the root and never removes or rewrites earlier files; reading
keeps the latest version of every page across snapshots (by fetched_at, then
fetch_id). Writing the same pages twice therefore leaves the store's content
unchanged, and a write that fails half way adds nothing that a read would prefer over
a complete version. A NULL chronicle is written as Spark's default partition and read
back as NULL.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_COLUMNS = ["chronicle", "kind", "page_key", "fetch_id", "fetched_at", "url", "html", "n_fetches"]
PAGE = ["chronicle", "kind", "page_key"]


def write_page_store(pages: DataFrame, root: str) -> str:
    """Add a snapshot of pages under root; returns the snapshot folder."""
    run = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    folder = os.path.join(root, f"run={run}")
    (
        pages.select(*STORE_COLUMNS)
        .sortWithinPartitions("chronicle", "kind")
        .write.partitionBy("chronicle", "kind")
        .parquet(folder)
    )
    return folder


def read_page_store(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every page across all snapshots of the store."""
    df = spark.read.option("basePath", root).parquet(root)
    df = df.select(
        F.col("chronicle").cast("string").alias("chronicle"),
        F.col("kind").cast("string").alias("kind"),
        "page_key", "fetch_id", "fetched_at", "url", "html", "n_fetches", "run",
    )
    latest = F.struct("fetched_at", "fetch_id")
    best = df.groupBy(*PAGE).agg(F.max_by("fetch_id", latest).alias("fetch_id"))
    rows = df.join(best.select("fetch_id"), "fetch_id")
    agg = rows.groupBy("fetch_id").agg(F.max_by(F.struct(*[c for c in STORE_COLUMNS if c != "fetch_id"]), "run").alias("r"))
    return agg.select("fetch_id", "r.*").select(*STORE_COLUMNS)
