"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI casts (bad text becomes null only through
# try_* functions), UTC session time so dates never shift, and AQE so shuffle
# partition counts and skewed joins are re-planned from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state grows with the feed; RocksDB keeps it on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def build_session(master: str | None = None, app_name: str = "orderlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def limit_batches(spark: SparkSession, most: int = BATCH_BYTES) -> None:
    """Let the session send rows to Python in batches of about ``most`` bytes, unless it
    was given a limit of its own.

    By default a batch of long texts grows to 64 MB, in the executor and again in each of
    its Python processes.  The setting outlives the call, as results are computed only
    when they are used; a later call replaces it.
    """
    if spark.conf.getAll.get(BATCH_LIMIT) == spark.conf.get("orderlens.batchBytes", None):
        spark.conf.set("orderlens.batchBytes", str(most))
        spark.conf.set(BATCH_LIMIT, str(most))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir``.  Only a local-mode session with no
    such setting gets a fresh folder of its own; on a cluster a machine-local
    folder would be invisible to other executors, so the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "can reach (for example on HDFS or object storage)")
    local = tempfile.mkdtemp(prefix="orderlens-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared folder for one run's output."""
    root = shared_dir(spark)
    return f"{root}/orderlens-{purpose}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet into a new folder of the shared folder and
    read it back: a lineage cut that costs a single job (a checkpoint of an
    unpersisted plan computes it twice) and survives lost executors."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
