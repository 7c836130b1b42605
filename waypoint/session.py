"""Session helpers: recommended settings and the shared folders a job writes to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are tuned for (overrides passed to build_session win).
RECOMMENDED_CONF = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed join partitions
    # (one airline or state can hold a large share of rows) and switch a shuffle join to a
    # broadcast when a side turns out small at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Large scans: about 256 MB of Parquet per task.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Report dates and arrival months are calendar values in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Overwrites replace whole tables unless a job asks for dynamic partition overwrite.
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streaming state grows with days x airports; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "waypoint", master: str | None = None, **conf: str) -> SparkSession:
    """Create a session with the recommended settings plus ``conf`` overrides.

    When a session is already active it is returned as it is, with only the explicit
    ``conf`` overrides applied: its owner's settings are not replaced.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        for key, value in conf.items():
            active.conf.set(key, value)
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it in ``spark.checkpoint.dir``.

    The SparkContext value wins; otherwise the session setting is applied to the context.
    There is no fallback to a machine-local folder: executors on other hosts could not read it.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder (``spark.sql.warehouse.dir``), shared by the cluster."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
