"""Registry of reports, model trainers and live views that run on a lake, and queries that run on extracts."""

import inspect
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiffin.analytics import customers, drivers, orders, places, restaurants
from tiffin.analytics import queries as analytics_queries
from tiffin.features import monitoring, point_in_time, supply
from tiffin.features import queries as feature_queries
from tiffin.functions.times import WEEK
from tiffin.jobs import marts
from tiffin.jobs import queries as job_queries
from tiffin.models import (
    attribution,
    backtest,
    cancellation,
    delivery_time,
    demand,
    linear,
    search,
    zones,
)
from tiffin.models import queries as model_queries
from tiffin.plans.bronze import to_messages
from tiffin.plans.marts import NUMERIC_FACTS
from tiffin.quality import events, ingestion
from tiffin.quality import queries as quality_queries
from tiffin.sources.lake import Lake
from tiffin.streaming import queries as streaming_queries
from tiffin.streaming.messages import DistinctMessages, HotKeys
from tiffin.streaming.metrics import HourlyMetrics, RejectMonitor, SlidingCancelRate
from tiffin.streaming.orders import DeliveryTimes, OrderState, OverdueOrders
from tiffin.streaming.progress import progress_report
from tiffin.streaming.scoring import EnrichedEvents, RemainingTimes
from tiffin.streaming.sessions import DriverSessions


def _make_silver_report(
    report: Callable[[DataFrame], DataFrame],
) -> Callable[[Lake], DataFrame]:
    return lambda lake: report(lake.silver.read())


def _make_bronze_report(
    report: Callable[[DataFrame], DataFrame],
) -> Callable[[Lake], DataFrame]:
    return lambda lake: report(lake.bronze.read())


def _make_message_report(
    report: Callable[[DataFrame], DataFrame],
) -> Callable[[Lake], DataFrame]:
    return lambda lake: report(to_messages(lake.bronze.read()))


REPORTS: dict[str, Callable[[Lake], DataFrame]] = {
    "order_lifecycle_snapshot": _make_silver_report(orders.lifecycle_snapshot),
    "order_status_history": _make_silver_report(orders.status_history),
    "order_funnel_daily": _make_silver_report(orders.daily_funnel),
    "order_performance_totals": _make_silver_report(orders.performance_totals),
    "approx_stage_durations": _make_silver_report(orders.stage_durations),
    "eta_accuracy_by_restaurant": _make_silver_report(restaurants.quote_accuracy),
    "eta_revision_accuracy": _make_silver_report(restaurants.quote_revisions),
    "restaurant_rolling_metrics": _make_silver_report(restaurants.rolling_metrics),
    "restaurant_daily_leaders": _make_silver_report(restaurants.daily_leaders),
    "driver_daily_utilization": _make_silver_report(drivers.daily_utilization),
    "dispatch_markets": _make_silver_report(drivers.markets),
    "customer_weekly_retention": _make_silver_report(customers.weekly_retention),
    "approx_active_customers": lambda lake: customers.publish_active_customers(
        lake, lake.silver.read()
    ),
    "delivery_time_by_distance": _make_silver_report(places.ride_times),
    "demand_hotspots": _make_silver_report(places.hotspots),
    "delivery_zones": _make_silver_report(zones.zoned_orders),
    "delay_attribution": _make_silver_report(attribution.delay_effects),
    "eta_model_backtest": _make_silver_report(backtest.quote_correction_errors),
    "load_features_point_in_time": _make_silver_report(point_in_time.load_at_event),
    "on_time_rate_point_in_time": _make_silver_report(
        point_in_time.on_time_rate_at_event
    ),
    "closed_hour_metrics_as_of": _make_silver_report(
        point_in_time.closed_hour_at_event
    ),
    "fct_eta_features_point_in_time": _make_silver_report(point_in_time.facts_at_event),
    "eta_feature_leakage": _make_silver_report(point_in_time.leakage),
    "nearby_driver_supply": _make_silver_report(supply.drivers_near_orders),
    "lifecycle_violations": _make_silver_report(events.broken_lifecycles),
    "freshness_history": _make_silver_report(events.past_freshness),
    "gold_hour_settling": _make_silver_report(events.hour_settling),
    "hourly_volume_anomalies": _make_silver_report(events.volume_anomalies),
    "driver_position_jumps": _make_silver_report(events.position_jumps),
    "spelling_variant_audit": _make_silver_report(events.spelling_variants),
    "layer_reconciliation": _make_bronze_report(ingestion.reconcile_layers),
    "offset_gap_audit": _make_bronze_report(ingestion.offset_gaps),
    "repeated_key_audit": _make_bronze_report(ingestion.repeated_steps),
    "out_of_order_audit": _make_bronze_report(ingestion.lateness_by_partition),
    "approx_ingest_latency": _make_bronze_report(ingestion.ingest_latency),
    "bronze_column_profile": _make_bronze_report(ingestion.column_profile),
    "payload_schema_drift": _make_message_report(ingestion.payload_fields),
    "log_partition_balance": _make_message_report(ingestion.partition_balance),
    "eta_feature_correlations": lambda lake: monitoring.compute_pairwise_correlations(
        lake.feature_mart.read(), NUMERIC_FACTS
    ),
    "fct_incremental_drift": marts.feature_mart_drift,
    "stream_progress_report": progress_report,
}

TRAINERS: dict[str, Callable[[Lake, datetime], DataFrame | None]] = {
    "delivery_time": lambda lake, cutoff: delivery_time.train_and_score(
        lake.silver.read(), cutoff, lake.model_root(delivery_time.DELIVERY_TIME_MODEL)
    ),
    "delivery_time_search": lambda lake, cutoff: search.run_model_search(
        lake, lake.silver.read(), [cutoff - WEEK, cutoff]
    ),
    "delivery_window": lambda lake, cutoff: delivery_time.predict_delivery_intervals(
        lake.silver.read(), cutoff
    ),
    "remaining_time": lambda lake, cutoff: delivery_time.train_remaining_time(
        lake.silver.read(), cutoff, lake.model_root(delivery_time.REMAINING_TIME_MODEL)
    ),
    "cancel_risk": lambda lake, cutoff: cancellation.train_and_score(
        lake.silver.read(), cutoff, lake.model_root(cancellation.CANCEL_RISK_MODEL)
    ),
    "quote_baseline": lambda lake, cutoff: linear.save_quote_baseline(
        lake, lake.eta_features.read().filter(col("event_ts") < cutoff)
    ),
    "demand": lambda lake, cutoff: demand.forecast_week_ahead(
        lake.silver.read(), cutoff
    ),
}

# Live views, grouped by source stream.
MESSAGE_VIEWS = (DistinctMessages, HotKeys)
BRONZE_VIEWS = (HourlyMetrics, RejectMonitor, OrderState, EnrichedEvents)
SILVER_VIEWS = (
    SlidingCancelRate,
    DeliveryTimes,
    OverdueOrders,
    DriverSessions,
    RemainingTimes,
)
LIVE_VIEWS = {
    view.name: view for view in (*MESSAGE_VIEWS, *BRONZE_VIEWS, *SILVER_VIEWS)
}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        streaming_queries,
        job_queries,
        quality_queries,
        analytics_queries,
        feature_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
