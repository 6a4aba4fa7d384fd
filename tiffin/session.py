"""Spark session setup and configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Performance tuning for large lakes; none of these settings affect results.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition on one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # zstd compresses raw payloads much better than the default codec, at about the same speed.
    "spark.sql.parquet.compression.codec": "zstd",
    # Keep streaming state on disk and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No stream here emits rows when its watermark advances, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# These must be set before Spark starts.
STARTUP_SETTINGS = {
    # Capturing the Python call site of every column takes longer than processing a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid recompilation: a refresh or batch generates more classes than the 100 Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each stream runs in a cloned session; disabling class loader isolation lets it reuse the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's settings. Master, resources and storage come from spark-submit.

    ``overrides`` take precedence over all settings, and spark-submit takes precedence over ``SQL_SETTINGS``.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Apply any unset ``SQL_SETTINGS`` to streams started in this context, however the session was built.

    In local mode, also default to one shuffle partition per core. Spark cannot coalesce state store partitions
    and commits each one in every micro-batch, so the default of 200 makes even a small batch slow.
    """
    sc = spark.sparkContext
    local_settings = (
        {"spark.sql.shuffle.partitions": sc.defaultParallelism}
        if sc.master.startswith("local")
        else {}
    )
    with unless_set(spark, SQL_SETTINGS | local_settings):
        yield


@contextmanager
def unless_set(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    missing_settings = {
        key: value for key, value in settings.items() if not spark.conf.get(key, None)
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
