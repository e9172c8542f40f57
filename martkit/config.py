"""Where jobs keep what they write.

Tables, JSON-lines exports, snapshots and streaming checkpoints all live under
locations read from the Spark session, so a cluster points them at shared
storage once and every job follows.  Nothing here falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Session setting that overrides where martkit writes tables and exports.
OUTPUT_DIR_CONF = "spark.martkit.output.dir"


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def output_root(spark: SparkSession) -> str:
    """Root folder for tables and exports: the martkit setting, else the warehouse."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return _strip_slash(root)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none, one is set under the output root so that
    ``DataFrame.checkpoint`` and streaming checkpoints still land on the same
    shared storage as the tables.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        root = output_root(spark) + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return _strip_slash(root)


def export_path(spark: SparkSession, *parts: str) -> str:
    """Folder for a JSON-lines export under the output root."""
    return "/".join([output_root(spark), "exports", *parts])


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint folder of one named streaming job."""
    return f"{checkpoint_root(spark)}/streams/{name}"


#: Settings for large clusters.  Adaptive execution coalesces small shuffle
#: partitions, converts joins to broadcasts when a side proves small at run
#: time, and splits partitions that a hot key has made skewed (for inner, semi,
#: anti and outer joins on the streamed side).  Shuffle partitions start high so
#: no partition outgrows executor memory; AQE merges them down to the advisory size.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (pair counts, current documents) grows with the data: keep it in RocksDB
    # on local disk, checkpointed incrementally, instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_cluster_settings(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Apply ``CLUSTER_SETTINGS`` (and any overrides) to a session."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        spark.conf.set(key, value)
