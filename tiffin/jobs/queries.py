"""Batch job entry points. Each runs on the extracts in a data directory, using its own scratch lake."""

import logging
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    octet_length,
    zeroifnull,
)

from tiffin.domain import (
    DELIVERED,
    EVENT_ORDER,
    KAFKA_POSITION_COLUMNS,
    STEP_KEY,
    status_is,
)
from tiffin.jobs import exchange, gold, marts, recovery
from tiffin.jobs.refresh import try_refresh
from tiffin.operators.frames import create_small_df
from tiffin.operators.joins import null_safe_join
from tiffin.plans.gold import HOUR_KEY
from tiffin.plans.history import build_change_feed, get_silver_as_of
from tiffin.quality.gate import QualityError
from tiffin.sources.extracts import (
    BRONZE,
    SILVER,
    create_lake_with_silver,
    read,
    stream,
)
from tiffin.sources.lake import Lake
from tiffin.sources.landing import count_files_per_day
from tiffin.sources.replay import Spans
from tiffin.sources.table import Batch
from tiffin.streaming.runner import start

log = logging.getLogger(__name__)

# Ingestion cutoff for the first incremental mart run. The second run sees all data.
FIRST_MART_RUN = datetime(2026, 3, 20, 19, tzinfo=UTC)
MART_LOOKBACK = timedelta(hours=48)
AS_OF_TIMESTAMPS = tuple(datetime(2026, 3, day, 19, tzinfo=UTC) for day in (25, 28, 31))
SCHEMA_EVOLUTION_FIELDS = {"tip_usd": "double", "note": "string", "device.build": "int"}


def gold_restaurant_ops_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold and return its hourly restaurant metrics."""
    return _lake_with_gold(spark, data_dir).hourly_metrics.read().drop("window_date")


def gold_eta_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold and return its ETA model features."""
    return _lake_with_gold(spark, data_dir).eta_features.read().drop("status")


def stg_eta_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold and return the ETA features staging view exposed to SQL users."""
    return exchange.get_views(_lake_with_gold(spark, data_dir), ["eta_model_features"])[
        "stg_eta_model_features"
    ]


def stg_restaurant_ops_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly metrics and return the staging view exposed to SQL users."""
    lake = create_lake_with_silver(spark, data_dir)
    gold.build_hourly_metrics(lake)
    return exchange.get_views(lake, ["restaurant_ops_metrics"])[
        "stg_restaurant_ops_metrics"
    ]


def fct_eta_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the feature mart, joining each event to its restaurant's hourly metrics."""
    lake = _lake_with_gold(spark, data_dir)
    marts.rebuild_feature_mart(lake)
    return lake.feature_mart.read()


def fct_eta_features_half_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature mart with end-exclusive hourly windows, giving exactly one row per event."""
    lake = _lake_with_gold(spark, data_dir)
    marts.rebuild_feature_mart(lake, half_open=True)
    return lake.feature_mart.read()


def fct_eta_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature mart after two runs, the second loading only events past the high-water mark."""
    lake = _lake_after_first_mart_run(spark, data_dir)
    gold.build_gold(lake)
    marts.update_feature_mart(lake)
    return lake.feature_mart.read()


def fct_incremental_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature mart after two runs, the second using a two-day lookback for late-arriving events."""
    lake = _lake_after_first_mart_run(spark, data_dir)
    marts.advance_feature_mart(lake, lake.silver.read(), MART_LOOKBACK)
    return lake.feature_mart.read()


def fct_incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that are missing or stale in the feature mart after two incremental runs."""
    lake = _lake_after_first_mart_run(spark, data_dir)
    gold.build_gold(lake)
    marts.update_feature_mart(lake)
    return marts.feature_mart_drift(lake)


def fct_append_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature mart after two runs, the second adding a delivery count column to Gold and the mart."""
    lake = _lake_after_first_mart_run(spark, data_dir)
    gold.build_gold(
        lake, extra_metrics={"delivered_count": count_if(status_is(DELIVERED))}
    )
    marts.update_feature_mart(
        lake, extra={"restaurant_recent_delivered": "delivered_count"}
    )
    return lake.feature_mart.read()


def dim_restaurant_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly metrics and roll them up to the daily restaurant mart."""
    lake = create_lake_with_silver(spark, data_dir)
    gold.build_hourly_metrics(lake)
    marts.build_daily_mart(lake)
    return lake.daily_mart.read()


def gated_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh as of Silver's latest ingestion time and return the outcome of each step."""
    return try_refresh(
        create_lake_with_silver(spark, data_dir), at="_ingested_at"
    ).steps()


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates that merging Bronze into Silver would produce."""
    return build_change_feed(
        read(spark, data_dir, SILVER), read(spark, data_dir, BRONZE)
    )


def silver_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct a point-in-time Silver snapshot from Bronze for each of ``AS_OF_TIMESTAMPS``."""
    return get_silver_as_of(read(spark, data_dir, BRONZE), AS_OF_TIMESTAMPS)


def rebuild_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lake from raw Bronze payloads and return Silver, even if the quality gate blocks Gold."""
    lake = Lake.scratch(spark)
    try:
        recovery.rebuild(lake, read(spark, data_dir, BRONZE), at="_ingested_at")
    except QualityError as error:
        log.warning("Gold was not rebuilt: %s", error)
    return lake.silver.read()


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected Bronze rows that pass validation after known repairs are applied."""
    recovered_df = recovery.recover_rejected(
        Lake.scratch(spark), read(spark, data_dir, BRONZE)
    )
    return recovered_df.select(
        *KAFKA_POSITION_COLUMNS,
        "_ingested_at",
        *STEP_KEY,
        "customer_id",
        "order_value_usd",
        "event_ts",
        "repairs",
    )


def bronze_schema_widening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Bronze rows with the tip, note and device build fields that producers added later."""
    table = recovery.widen_bronze(
        Lake.scratch(spark), read(spark, data_dir, BRONZE), SCHEMA_EVOLUTION_FIELDS
    )
    return table.read().select(
        *KAFKA_POSITION_COLUMNS,
        "_ingested_at",
        *STEP_KEY,
        "tip_usd",
        "note",
        "device_build",
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into many small files, compact them, and compute daily statistics from the compacted files."""
    lake = Lake.scratch(spark)
    stream_df = stream(spark, data_dir, BRONZE).repartition(
        spark.sparkContext.defaultParallelism, *KAFKA_POSITION_COLUMNS
    )
    start(
        lake.bronze.appender(stream_df), f"{lake.checkpoints}/landing", every=None
    ).awaitTermination()
    files_before_df = count_files_per_day(lake.bronze.read_dated()).withColumnRenamed(
        "files", "files_before"
    )

    lake.bronze.compact(before=date.max)
    compacted_df = lake.bronze.read_dated()
    daily_stats_df = compacted_df.groupBy("ingest_date").agg(
        count("*").alias("row_count"),
        count_distinct(*KAFKA_POSITION_COLUMNS).alias("distinct_messages"),
        zeroifnull(F.sum(octet_length("raw_value"))).alias("raw_bytes"),
        F.min("_ingested_at").alias("first_ingested"),
        F.max("_ingested_at").alias("last_ingested"),
    )
    files_after_df = count_files_per_day(compacted_df).withColumnRenamed(
        "files", "files_after"
    )
    return daily_stats_df.join(files_before_df, "ingest_date").join(
        files_after_df, "ingest_date"
    )


def _lake_with_copied_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    lake.silver.overwrite(read(spark, data_dir, SILVER))
    return lake


def _lake_with_gold(spark: SparkSession, data_dir: str) -> Lake:
    lake = create_lake_with_silver(spark, data_dir)
    gold.build_gold(lake)
    return lake


def _lake_after_first_mart_run(spark: SparkSession, data_dir: str) -> Lake:
    lake = create_lake_with_silver(spark, data_dir)
    gold.build_gold(
        lake, lake.silver.read().filter(col("_ingested_at") < FIRST_MART_RUN)
    )
    marts.update_feature_mart(lake)
    return lake
