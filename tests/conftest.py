"""Shared fixtures: one local Spark session and the folder holding the scale folders."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from grimoire.session import JOB_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("grimoire-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="grimoire-test-ckpt-"))
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_odd(data_root) -> str:
    return os.path.join(data_root, "odd")


FETCH_SCHEMA = (
    "fetch_id bigint, chronicle string, kind string, page_key string, url string, page_no int, "
    "search_id bigint, fetched_at timestamp, stored_at timestamp, status int, html string"
)

PAD = "<!-- " + "filler " * 800 + " -->"


def ts(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 3, day, hour, tzinfo=timezone.utc)


def fetch(fid, kind, key, url, html, day=1, chronicle="lu4", stored_day=None, page_no=None, search_id=None):
    """One fetch-table row; html gets a comment pad so that it counts as a complete page."""
    body = None if html is None else html + PAD
    return (fid, chronicle, kind, key, url, page_no, search_id, ts(day), ts(stored_day or day), 200, body)


def write_tables(spark, folder: str, **tables) -> str:
    """Write test tables as <name>.parquet under folder; values are (rows, ddl schema)."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


@pytest.fixture
def table_dir(tmp_path) -> str:
    return str(tmp_path)
