"""Point-in-time Gold features, computed as of just before each event to match what a model sees at serving time.

Events are unioned into a timeline with their driver's history, and then with their restaurant's history.
Event columns are carried through both as-of aggregation passes, which avoids a self-join.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from tiffin.domain import (
    DEFAULT_ON_TIME_RATE,
    DRIVER_ACTIVE_STATUSES,
    RESTAURANT_OPEN_STATUSES,
    ON_TIME_LOOKBACK_ROWS,
    STEP_KEY,
    status_is,
)
from tiffin.features.monitoring import compute_training_serving_skew
from tiffin.functions.times import shift_timestamp
from tiffin.operators.frames import union_by_name
from tiffin.operators.ordered import with_as_of_aggregates, with_rolling_aggregates
from tiffin.plans.gold import (
    DELIVERY_ORDER,
    BASE_EVENT_COLUMNS,
    HOUR_KEY,
    MODEL_FEATURES,
    delivery_outcomes,
    eta_features,
    hourly_metrics,
    with_hour,
)
from tiffin.plans.marts import FACT_COLUMNS, HOUR_FEATURES, with_hour_features
from tiffin.plans.orders import get_lifecycle_events, order_timeline_window
from tiffin.sources.scratch import materialize

# Maps each load feature to its entity key column and the statuses that count toward the load.
_LOAD_FEATURES = {
    "driver_active_orders": ("driver_id", DRIVER_ACTIVE_STATUSES),
    "restaurant_open_orders": ("restaurant_id", RESTAURANT_OPEN_STATUSES),
}


def load_at_event(silver: DataFrame) -> DataFrame:
    """Return each event with its driver's active and its restaurant's open order counts just before the event."""
    events_df = silver.select(*STEP_KEY, "restaurant_id", "driver_id", "event_ts")
    deltas_df = _compute_load_deltas(silver)
    return _join_history_as_of(
        _join_history_as_of(events_df, "driver_active_orders", deltas_df),
        "restaurant_open_orders",
        deltas_df,
    )


def on_time_rate_at_event(silver: DataFrame) -> DataFrame:
    """Return each event with its restaurant's rolling on-time rate over the most recent prior deliveries."""
    events_df = silver.select(*STEP_KEY, "restaurant_id", "event_ts")
    as_of_df = with_as_of_aggregates(
        events_df,
        _compute_rolling_on_time_rates(silver),
        ["restaurant_id"],
        *DELIVERY_ORDER,
        maxima={"last": col("standing")},
    )
    return as_of_df.select(
        *events_df.columns,
        zeroifnull("last.deliveries").alias("history_rows"),
        col("last.event_ts").alias("last_delivery_ts"),
        coalesce("last.rate", lit(DEFAULT_ON_TIME_RATE)).alias(
            "restaurant_on_time_rate_rolling"
        ),
    )


def closed_hour_at_event(silver: DataFrame) -> DataFrame:
    """Return each event with the metrics of its restaurant's last closed hourly window, regardless of age.

    An event's own window always has metrics, so the last closed window is the restaurant's previous
    row in the hourly metrics. A lag and an equi-join can therefore replace an as-of join.
    """
    lag_columns = {"window_end": "window_end", **HOUR_FEATURES}
    restaurant_window = Window.partitionBy("restaurant_id").orderBy("window_start")
    previous_hour_df = hourly_metrics(silver.filter(isnotnull("restaurant_id"))).select(
        *HOUR_KEY,
        *(
            lag(metric).over(restaurant_window).alias(name)
            for name, metric in lag_columns.items()
        ),
    )
    joined_df = with_hour(silver).join(previous_hour_df, list(HOUR_KEY), "left")
    return joined_df.select(*STEP_KEY, "restaurant_id", "event_ts", *lag_columns)


def facts_at_event(silver: DataFrame) -> DataFrame:
    """Return the feature mart's columns, one row per event, with all features as of just before the event.

    Training on these rows avoids training-serving skew.
    """
    return _with_point_in_time_features(
        silver.select(*BASE_EVENT_COLUMNS, "status"), silver
    ).select(*FACT_COLUMNS, "status")


def leakage(silver: DataFrame) -> DataFrame:
    """Measure leakage by comparing mart features with ``facts_at_event`` using ``compute_training_serving_skew``."""
    features = [*MODEL_FEATURES, *HOUR_FEATURES]
    mart_df = with_hour_features(
        eta_features(silver), hourly_metrics(silver), half_open=True
    )
    events_df = mart_df.select(*BASE_EVENT_COLUMNS, struct(*features).alias("stored"))
    return compute_training_serving_skew(
        _with_point_in_time_features(events_df, silver), features
    )


def _with_point_in_time_features(events_df: DataFrame, silver: DataFrame) -> DataFrame:
    deltas_df = _compute_load_deltas(silver)
    # Hourly metrics are available at window_end. The as-of lookup is exclusive, so shift them back 1 microsecond.
    hourly_df = hourly_metrics(silver).select(
        "restaurant_id",
        shift_timestamp("window_end", timedelta(microseconds=-1)).alias("event_ts"),
        struct("window_end", *HOUR_FEATURES.values()).alias("closed"),
    )
    driver_load_df = _join_history_as_of(events_df, "driver_active_orders", deltas_df)
    history_df = union_by_name(
        deltas_df, _compute_rolling_on_time_rates(silver), hourly_df
    )
    return _join_history_as_of(
        driver_load_df,
        "restaurant_open_orders",
        history_df,
        last=col("standing"),
        hour=col("closed"),
    ).withColumns(
        {
            "restaurant_on_time_rate_rolling": coalesce(
                "last.rate", lit(DEFAULT_ON_TIME_RATE)
            )
        }
        | {name: col(f"hour.{metric}") for name, metric in HOUR_FEATURES.items()}
    )


def _compute_load_deltas(silver: DataFrame) -> DataFrame:
    """Emit a ``change`` of +1 when an order enters a driver's or restaurant's load, and -1 when it leaves."""
    entity_keys = [entity_key for entity_key, _ in _LOAD_FEATURES.values()]
    delta_structs = []
    for entity_key, statuses in _LOAD_FEATURES.values():
        current_id = when(status_is(*statuses), col(entity_key))
        previous_id = lag(current_id).over(order_timeline_window())
        for entity_id, delta in ((current_id, 1), (previous_id, -1)):
            key_columns = (
                when(
                    lit(name == entity_key) & ~current_id.eqNullSafe(previous_id),
                    entity_id,
                ).alias(name)
                for name in entity_keys
            )
            delta_structs.append(struct(*key_columns, lit(delta).alias("change")))
    deltas_df = get_lifecycle_events(silver).select(
        "order_id", "event_ts", array(*delta_structs).alias("moves")
    )
    return materialize(
        deltas_df.select("order_id", "event_ts", inline("moves")).dropna(
            "all", subset=entity_keys
        ),
        "moves",
    )


def _compute_rolling_on_time_rates(silver: DataFrame) -> DataFrame:
    """Return the restaurant's rolling on-time rate up to and including each delivery, in a ``standing`` struct."""
    aggregates = {"deliveries": count("*"), "rate": avg("on_time")}
    deliveries_df = delivery_outcomes(silver)
    rates_df = with_rolling_aggregates(
        deliveries_df,
        ["restaurant_id"],
        DELIVERY_ORDER,
        aggregates,
        ON_TIME_LOOKBACK_ROWS,
        include_current=True,
    )
    return rates_df.select(
        "restaurant_id",
        *DELIVERY_ORDER,
        struct(*DELIVERY_ORDER, *aggregates).alias("standing"),
    )


def _join_history_as_of(
    events_df: DataFrame,
    load_feature: str,
    history_df: DataFrame,
    **latest_columns: Column,
) -> DataFrame:
    """Add ``load_feature`` and the most recent ``latest_columns`` values from the entity's history before each event."""
    entity_key, _ = _LOAD_FEATURES[load_feature]
    entity_history_df = history_df.dropna(subset=entity_key)
    return with_as_of_aggregates(
        events_df,
        entity_history_df,
        [entity_key],
        "event_ts",
        "order_id",
        sums={load_feature: col("change")},
        maxima=latest_columns,
    )
