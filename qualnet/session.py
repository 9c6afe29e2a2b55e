"""Spark session settings the library relies on."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings applied when the library builds its own session. On a cluster the
# session usually comes from the platform; these are then only defaults.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication state grows with the facts; RocksDB keeps it
    # on local disk with only a bounded cache in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # There is a store for every shuffle partition; each would reserve megabytes of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def build_session(master: str | None = None, app_name: str = "qualnet",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the library's defaults (AQE on, UTC clock)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The session's table folder (``spark.sql.warehouse.dir``)."""
    path = spark.conf.get("spark.sql.warehouse.dir", None) or os.path.abspath("spark-warehouse")
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for written result tables: ``qualnet.output.dir``, else one in the warehouse.

    Spark's own default for the warehouse is a folder of the driver's machine. Where executors run apart
    from the driver, results then go to the folder of the checkpoints, which all of them share.
    """
    root = spark.conf.get("qualnet.output.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if (master != "local" and not master.startswith("local[")
            and warehouse_dir(spark).removeprefix("file:") == os.path.abspath("spark-warehouse")):
        # Spark gives each session a folder of its own in there; results outlast the session.
        return os.path.dirname(ensure_checkpoint_dir(spark).rstrip("/")) + "/qualnet"
    return warehouse_dir(spark) + "/qualnet"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, naming one only when it is unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; it is used as
    is. Only when nothing is set is a folder under the warehouse chosen, in a
    local run; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    target = configured or (warehouse_dir(spark) + "/_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of each query run in here go when the query ends.

    Otherwise they stay on disk until the driver happens to collect its garbage. Meant for steps that end in a
    checkpoint, after which nobody reads their shuffles again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
