"""Consumer-facing data marts and the staging views over Gold that feed them."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, expr, try_divide

from tiffin.functions.times import DAY, HOUR, floor_to
from tiffin.functions.values import round_stable
from tiffin.operators.latest import get_latest_per_key
from tiffin.plans.gold import (
    BASE_EVENT_COLUMNS,
    HOUR_KEY,
    MODEL_FEATURES,
    build_eta_features_for_events,
    hourly_metrics,
    with_hour,
)

# Maps mart columns to their source columns in the hourly metrics.
HOUR_FEATURES = {
    "restaurant_recent_cancel_rate": "cancel_rate",
    "restaurant_recent_avg_eta": "avg_eta_minutes",
}
NUMERIC_FACTS = ("eta_minutes", *MODEL_FEATURES, *HOUR_FEATURES)
FACT_COLUMNS = ("order_id", "restaurant_id", "driver_id", *NUMERIC_FACTS, "event_ts")


class StagingView(NamedTuple):
    """A projection and filter over a Gold table, defining the columns and rows that marts can rely on."""

    source: str
    columns: tuple[str, ...]
    condition: str

    def __call__(self, gold: DataFrame, *extra_columns: str) -> DataFrame:
        return gold.filter(self.condition).select(
            *dict.fromkeys([*self.columns, *extra_columns])
        )


# Staging keeps only feature rows with an order ID and hours with at least one event.
staged_features = StagingView(
    "eta_model_features",
    (
        "order_id",
        "restaurant_id",
        "driver_id",
        "eta_minutes",
        *MODEL_FEATURES,
        "event_ts",
    ),
    "order_id IS NOT NULL",
)
staged_metrics = StagingView(
    "restaurant_ops_metrics",
    (
        *HOUR_KEY,
        "window_end",
        "order_count",
        "avg_order_value",
        "canceled_count",
        "cancel_rate",
        "avg_eta_minutes",
    ),
    "order_count > 0",
)


def build_feature_facts(
    features: DataFrame,
    metrics: DataFrame,
    extra_metrics: Mapping[str, str] | None = None,
    half_open: bool = False,
) -> DataFrame:
    """Select the mart columns from ``with_hour_features``. ``extra_metrics`` maps added columns to source metrics."""
    return with_hour_features(features, metrics, extra_metrics, half_open).select(
        *FACT_COLUMNS, *(extra_metrics or {})
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each order, breaking timestamp ties by status."""
    return get_latest_per_key(events, ["order_id"], ["event_ts", "status"])


def build_order_facts(
    features: DataFrame,
    metrics: DataFrame,
    extra_metrics: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one ``build_feature_facts`` row per order: its latest event, joined to that hour's metrics.

    Deduplicating first removes most rows from the join input.
    """
    return build_feature_facts(
        get_latest_events(features), metrics, extra_metrics, half_open=True
    )


def build_recent_order_facts(silver: DataFrame, cutoff_ts: Column) -> DataFrame:
    """Build the order facts for events after ``cutoff_ts``, without computing Gold for earlier events."""
    events = get_latest_events(
        silver.filter(col("event_ts") > cutoff_ts).select(*BASE_EVENT_COLUMNS, "status")
    )
    hourly = hourly_metrics(silver.filter(col("event_ts") >= floor_to(cutoff_ts, HOUR)))
    return build_feature_facts(
        staged_features(build_eta_features_for_events(events, silver)),
        staged_metrics(hourly),
        half_open=True,
    )


def with_hour_features(
    events: DataFrame,
    metrics: DataFrame,
    extra_metrics: Mapping[str, str] | None = None,
    half_open: bool = False,
) -> DataFrame:
    """Left-join each event to its restaurant's metrics for every hourly window containing the event time.

    Window bounds are inclusive, so an event exactly on the hour also matches the previous window.
    With ``half_open`` the end is exclusive, which gives exactly one row per event.

    Joining on the restaurant alone would compare each event with every hour of that restaurant's
    history in a single task. Instead, the range join is binned: each window is keyed by the clock hours
    of its bounds, which adds the hour to the join key and leaves at most two candidates per event.
    """
    bound_columns = ["window_start"] if half_open else ["window_start", "window_end"]
    metric_mapping = {**HOUR_FEATURES, **(extra_metrics or {})}
    binned_metrics = metrics.select(
        col("restaurant_id").alias("_restaurant"),
        explode(array(*bound_columns)).alias("_filed_under"),
        "window_end",
        *(col(metric).alias(name) for name, metric in metric_mapping.items()),
    )
    join_condition = expr(
        "restaurant_id = _restaurant AND window_start = _filed_under AND event_ts <= window_end"
    )
    return (
        with_hour(events)
        .join(binned_metrics, join_condition, "left")
        .select(*events.columns, *metric_mapping)
    )


def aggregate_daily_performance(metrics: DataFrame) -> DataFrame:
    """Roll up hourly metrics by restaurant and UTC day. Averages weight each hour equally."""
    return metrics.groupBy(
        "restaurant_id", floor_to("window_start", DAY).alias("order_date")
    ).agg(
        F.sum("order_count").alias("total_orders"),
        F.sum("canceled_count").alias("total_canceled"),
        round_stable(
            try_divide(F.sum("canceled_count"), F.sum("order_count")), 4
        ).alias("cancel_rate"),
        round_stable(avg("avg_order_value"), 2).alias("avg_order_value"),
        round_stable(avg("avg_eta_minutes"), 1).alias("avg_eta_minutes"),
    )
