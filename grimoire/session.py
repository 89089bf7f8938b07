"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew splits,
# runtime broadcast choice) and Arrow batches for the HTML extraction step.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def build_session(
    master: str = "local[8]", app: str = "grimoire", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """Create (or reuse) a local session with the job settings applied."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    for k, v in JOB_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            pass


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``. Only when
    the setting is absent and Spark runs in local mode is a private folder made
    and registered, so that single-machine runs and tests work too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="grimoire-work-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the work folder for one run's output."""
    import uuid

    base = work_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")



def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path, on any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path))
