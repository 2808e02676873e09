"""SparkSession helpers and the configuration that rowguard's jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_SETTINGS = {
    # Adaptive query execution splits join partitions skewed by a hot patient or user key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Expire cached metadata so plain SQL picks up crosswalk updates published by other sessions.
    "spark.sql.metadataCacheTTLSeconds": "1",
    # Query plans contain user and patient identifiers, so do not expose them in the Spark UI.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A single load or micro-batch exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("rowguard")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def with_fixed_file_splits(spark: SparkSession) -> SparkSession:
    """Return a clone of the session that uses the same file splits on every scan.

    By default, splits depend on the configuration and the number of executors at scan time.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    if cloned_session.conf.get(parallelism_key, None) is None:
        cloned_session.conf.set(parallelism_key, spark.sparkContext.defaultParallelism)
    return cloned_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def group_by_partition_bucket(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` and by input partition ID modulo the number of shuffle partitions.

    In a sketch aggregation, every task sends a full sketch to a single reducer. Merging within
    these buckets first keeps the reducer's fan-in from growing with the input.
    """
    bucket = F.spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    return df.withColumn("_task_group", bucket).groupBy(*keys, "_task_group")
