"""Entry points that run each streaming job to completion on the extracts in a data folder.

Jobs that are sensitive to arrival order use a ``Replay`` and restart from their checkpoint for
every batch. The others stream the extract files directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiffin.domain import OPEN_STATUSES, STEP_KEY
from tiffin.features.serving import publish_lookups
from tiffin.models.delivery_time import REMAINING_TIME_MODEL, train_remaining_time
from tiffin.models.examples import with_outcomes
from tiffin.models.queries import TRAINING_CUTOFF
from tiffin.operators.frames import max_timestamp
from tiffin.plans.gold import hourly_metrics
from tiffin.plans.marts import aggregate_daily_performance
from tiffin.sources.extracts import (
    BRONZE,
    MESSAGES,
    SILVER,
    create_lake_with_silver,
    read,
    stream,
    stream_path,
)
from tiffin.sources.lake import Lake
from tiffin.sources.replay import Replay
from tiffin.streaming.messages import DistinctMessages, HotKeys
from tiffin.streaming.metrics import HourlyMetrics, RejectMonitor, SlidingCancelRate
from tiffin.streaming.orders import DeliveryTimes, OrderState, OverdueOrders
from tiffin.streaming.scoring import EnrichedEvents, RemainingTimes
from tiffin.streaming.sessions import DriverSessions
from tiffin.streaming.view import LiveView


def stream_ops_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly restaurant metrics from the Bronze stream, with corrections applied."""
    return _run_with_replay(
        HourlyMetrics(Lake.scratch(spark)), read(spark, data_dir, BRONZE)
    )


def stream_sliding_cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restaurant's cancel rate over a one-hour sliding window, with alerts."""
    return _run_with_replay(
        SlidingCancelRate(Lake.scratch(spark)), read(spark, data_dir, SILVER)
    )


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected Bronze rows by rule, sender and hour, with alerts."""
    return _run_with_replay(
        RejectMonitor(Lake.scratch(spark)), read(spark, data_dir, BRONZE)
    )


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most advanced lifecycle status of each order."""
    return _run_to_completion(
        OrderState(Lake.scratch(spark)), stream(spark, data_dir, BRONZE)
    )


def stream_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order's created event to its delivered event."""
    return _run_with_replay(
        DeliveryTimes(Lake.scratch(spark)), read(spark, data_dir, SILVER)
    )


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for orders with no terminal event ingested by their deadline."""
    return _run_with_replay(
        OverdueOrders(Lake.scratch(spark)), read(spark, data_dir, SILVER)
    )


def stream_driver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's activity."""
    return _run_with_replay(
        DriverSessions(Lake.scratch(spark)), read(spark, data_dir, SILVER)
    )


def stream_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by dropping sender retries."""
    return _run_with_replay(
        DistinctMessages(Lake.scratch(spark)),
        read(spark, data_dir, MESSAGES),
        clock="msg_ts",
    )


def approx_hot_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message keys that account for roughly 1% or more of the stream."""
    return _run_to_completion(
        HotKeys(Lake.scratch(spark)), stream(spark, data_dir, MESSAGES)
    )


def stream_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish features from Silver and use them to enrich the Bronze events of open orders."""
    lake = Lake.scratch(spark)
    publish_lookups(lake, read(spark, data_dir, SILVER))
    return _run_to_completion(EnrichedEvents(lake), stream(spark, data_dir, BRONZE))


def stream_eta_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on data before the cutoff, score later steps as a stream, and join the actual remaining time."""
    lake = Lake.scratch(spark)
    silver_df = read(spark, data_dir, SILVER)
    train_remaining_time(
        silver_df, TRAINING_CUTOFF, lake.model_root(REMAINING_TIME_MODEL)
    )
    is_holdout = col("event_ts") >= TRAINING_CUTOFF
    scored = _run_to_completion(
        RemainingTimes(lake), stream(spark, data_dir, SILVER).filter(is_holdout)
    )
    actuals = with_outcomes(silver_df.filter(is_holdout), *OPEN_STATUSES).selectExpr(
        *STEP_KEY, "minutes AS actual_remaining"
    )
    return scored.join(actuals, list(STEP_KEY)).select(
        *STEP_KEY, "event_ts", "actual_remaining", "predicted_remaining"
    )


def _run_with_replay(
    view: LiveView, df: DataFrame, clock: str = "_ingested_at"
) -> DataFrame:
    Replay(view.chosen(df), clock).play(view.drain)
    return view.read()


def _run_to_completion(view: LiveView, df: DataFrame) -> DataFrame:
    view.drain(df)
    return view.read()
