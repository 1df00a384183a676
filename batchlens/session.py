"""Session-level helpers: shared scratch space and a default session builder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor, since it also holds the
    intermediate tables that cut long lineages. Where the setting is absent, a
    temporary folder is made only if driver and executors share one machine;
    on a cluster a :class:`RuntimeError` asks for the setting.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not is_single_machine(sc.master):
            raise RuntimeError(f"spark.checkpoint.dir must name a folder that all executors share (master {sc.master})")
        configured = tempfile.mkdtemp(prefix="batchlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def is_single_machine(master: str) -> bool:
    """True when tasks run inside the driver process, as with ``local[8]``."""
    return master == "local" or master.startswith("local[")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later passes read the columns they need from the files instead of
    computing ``df`` again, also after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/batchlens/{purpose}-{uuid.uuid4().hex}"


def build_session(app_name: str = "batchlens", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session for command-line runs on a cluster.

    Adaptive execution re-plans at stage boundaries: it coalesces small shuffle
    partitions, splits skewed join partitions (a hot customer) and turns joins
    into broadcasts when a side turns out small. Scans pack files into 256 MB
    splits; streaming state lives in RocksDB so large keyed state (one row per
    order id) spills to local disk instead of executor memory. Event times are
    UTC.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(128 * 1024 * 1024))
        .config("spark.sql.files.maxPartitionBytes", str(256 * 1024 * 1024))
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
