"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming progress write under the folder the
cluster names in ``spark.checkpoint.dir``. It must be a shared file system
path (HDFS, S3, ...) so that any executor and a restarted driver can read it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings the jobs rely on. Time arithmetic is done on epoch microseconds, so
# results do not depend on the session time zone; UTC only keeps shown values
# readable. AQE re-plans joins and splits skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "streamlens", extra: dict | None = None) -> SparkSession:
    """Build (or get) a session with the settings the jobs expect.

    ``master=None`` leaves the master to ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster it raises when the session names none: jobs never fall back
    to a folder on the local disk of one machine. A ``local[...]`` master runs
    everything on one machine, so there a fresh temporary folder is set as
    the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stream jobs")
        root = tempfile.mkdtemp(prefix="streamlens-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of one job under the checkpoint root."""
    run = run_id or uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), "streamlens", job, run)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on keep their state in RocksDB.

    Spark's default store holds all of it in the executors' heap. Processors with timers and
    expiring state need RocksDB too.
    """
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Free the shuffle files of each write within as soon as it has ended.

    Spark otherwise keeps them until the driver happens to collect garbage, so the disks
    of a long job fill up with shuffles of results that are already written.
    """
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write a result that is needed more than once below the checkpoint root, and read it back."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
