"""Gold layer: hourly restaurant metrics for dashboards and per-event model features."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    try_divide,
)

from tiffin.domain import (
    CANCELED,
    DEFAULT_ON_TIME_RATE,
    DELIVERED,
    DRIVER_ACTIVE_STATUSES,
    RESTAURANT_OPEN_STATUSES,
    ON_TIME_LOOKBACK_ROWS,
    STEP_KEY,
    quoted_on_time,
    status_is,
)
from tiffin.functions.times import HOUR, floor_to, shift_timestamp
from tiffin.operators.frames import union_by_name
from tiffin.operators.joins import fits_broadcast, lookup_join, nested_lookup_join
from tiffin.operators.latest import get_top_n_per_key
from tiffin.operators.ordered import with_rolling_aggregates
from tiffin.operators.overlap import run_concurrently
from tiffin.sources.scratch import materialize

# Silver columns passed through to each feature row.
BASE_EVENT_COLUMNS = (
    "order_id",
    "restaurant_id",
    "driver_id",
    "eta_minutes",
    "event_ts",
)

HOUR_KEY = ("restaurant_id", "window_start")
DELIVERY_ORDER = ("event_ts", "order_id")
MODEL_FEATURES = (
    "driver_active_orders",
    "restaurant_open_orders",
    "restaurant_on_time_rate_rolling",
)

# Default feature values for a driver or restaurant with no history.
FEATURE_DEFAULTS = dict(zip(MODEL_FEATURES, (0, 0, DEFAULT_ON_TIME_RATE)))

_RATE_KEY = ["order_id", "restaurant_id"]


def with_hour(events: DataFrame) -> DataFrame:
    """Add ``window_start``, the event time truncated to the UTC hour."""
    return events.withColumn("window_start", floor_to("event_ts", HOUR))


def hourly_metrics(
    silver: DataFrame, extra_aggs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Aggregate volume, average value, cancellations and average ETA per restaurant and event hour.

    Counts are of events, not distinct orders. ``extra_aggs`` maps column names to additional aggregates.
    """
    extra_aggs = extra_aggs or {}
    hourly = (
        with_hour(silver)
        .groupBy(*HOUR_KEY)
        .agg(
            count("order_id").alias("order_count"),
            avg("order_value_usd").alias("avg_order_value"),
            count_if(status_is(CANCELED)).alias("canceled_count"),
            avg("eta_minutes").alias("avg_eta_minutes"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )
    return hourly.select(
        *HOUR_KEY,
        shift_timestamp("window_start", HOUR).alias("window_end"),
        "order_count",
        "avg_order_value",
        "canceled_count",
        try_divide("canceled_count", "order_count").alias("cancel_rate"),
        "avg_eta_minutes",
        *extra_aggs,
    )


def compute_loads(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute driver load and restaurant backlog in a single scan and materialize the counts.

    Load counts a driver's accepted and picked-up events across the whole table. Backlog counts a
    restaurant's created and accepted events.
    """
    group_columns = ["driver_id", "restaurant_id"]
    active_events = silver.filter(
        status_is(*DRIVER_ACTIVE_STATUSES, *RESTAURANT_OPEN_STATUSES)
    )
    counts = materialize(
        active_events.groupingSets(
            [[column] for column in group_columns], *group_columns
        ).agg(
            count_if(status_is(*DRIVER_ACTIVE_STATUSES)).alias("driver_active_orders"),
            count_if(status_is(*RESTAURANT_OPEN_STATUSES)).alias(
                "restaurant_open_orders"
            ),
        ),
        "loads",
    )
    return (
        counts.select("driver_id", "driver_active_orders").dropna(),
        counts.select("restaurant_id", "restaurant_open_orders").dropna(),
    )


def delivery_outcomes(silver: DataFrame) -> DataFrame:
    """Return delivered events with a non-null restaurant, flagged ``on_time`` based on the quoted ETA."""
    delivered = silver.filter(status_is(DELIVERED) & isnotnull("restaurant_id"))
    return delivered.select(
        "restaurant_id", "event_ts", "order_id", quoted_on_time().alias("on_time")
    )


def compute_rolling_on_time_rates(deliveries: DataFrame) -> DataFrame:
    """For each order in ``delivery_outcomes``, compute the on-time rate of its restaurant's preceding deliveries."""
    rate_agg = {"restaurant_on_time_rate_rolling": avg("on_time")}
    rates = with_rolling_aggregates(
        deliveries,
        ["restaurant_id"],
        DELIVERY_ORDER,
        rate_agg,
        ON_TIME_LOOKBACK_ROWS,
        include_current=False,
    )
    return rates.select(*_RATE_KEY, *rate_agg)


def eta_features(silver: DataFrame) -> DataFrame:
    """Enrich every event with driver load, restaurant backlog and the rolling on-time rate.

    Load and backlog are counted over the whole table, and all events of an order share the rate at
    delivery time; see ``tiffin.features.point_in_time`` for point-in-time correct versions. ``status``
    is included as the last column so the mart can break ties between events with equal timestamps.
    """
    return _with_features(
        silver, silver, lambda: compute_rolling_on_time_rates(delivery_outcomes(silver))
    )


def build_eta_features_for_events(events: DataFrame, silver: DataFrame) -> DataFrame:
    """Build ``eta_features`` for a subset of Silver events. For a small subset, Silver is scanned but not shuffled."""
    events = materialize(events.select(*BASE_EVENT_COLUMNS, "status"), "events")
    return _with_features(
        events,
        silver,
        lambda: compute_rolling_on_time_rates(
            _filter_relevant_deliveries(events, delivery_outcomes(silver))
        ),
    )


def _filter_relevant_deliveries(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Keep each restaurant's deliveries from the earliest match in ``events`` onward, plus its lookback rows."""
    matched = deliveries.join(events, _RATE_KEY, "left_semi")
    start_times = materialize(
        matched.groupBy("restaurant_id").agg(F.min("event_ts").alias("first_needed")),
        "firsts",
    )
    joined = lookup_join(
        deliveries, start_times, ["restaurant_id"], spread_by=["order_id"]
    )
    is_before_start = col("event_ts") < col("first_needed")
    lookback = get_top_n_per_key(
        joined.filter(is_before_start),
        ["restaurant_id"],
        DELIVERY_ORDER,
        ON_TIME_LOOKBACK_ROWS,
    )
    return union_by_name(lookback, joined.filter(~is_before_start)).drop("first_needed")


def _with_features(
    events: DataFrame, silver: DataFrame, compute_rates: Callable[[], DataFrame]
) -> DataFrame:
    """Join the model features to ``events``. Rates and loads scan Silver separately, so they run concurrently."""
    rates, (driver_load, restaurant_backlog) = run_concurrently(
        silver.sparkSession, compute_rates, lambda: compute_loads(silver)
    )
    events = events.select(*BASE_EVENT_COLUMNS, "status")
    # Join driver load first, directly after the scan, so the many events with a null driver_id bypass that join.
    with_driver_load = lookup_join(
        events, driver_load, ["driver_id"], spread_by=STEP_KEY
    )
    if fits_broadcast(restaurant_backlog):
        events = with_driver_load.join(rates, _RATE_KEY, "left").join(
            broadcast(restaurant_backlog), "restaurant_id", "left"
        )
    else:
        events = nested_lookup_join(
            with_driver_load,
            restaurant_backlog,
            rates,
            "restaurant_id",
            "order_id",
            counted_in=events,
        )
    return events.fillna(FEATURE_DEFAULTS).select(
        *BASE_EVENT_COLUMNS, *MODEL_FEATURES, "status"
    )
