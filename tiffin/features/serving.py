"""Current feature values per restaurant and driver, for scoring incoming orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, isnotnull

from tiffin.domain import (
    DEFAULT_ON_TIME_RATE,
    RESTAURANT_OPEN_STATUSES,
    ON_TIME_LOOKBACK_ROWS,
    status_is,
)
from tiffin.operators.latest import get_top_n_per_key, get_latest_per_key
from tiffin.plans.gold import (
    DELIVERY_ORDER,
    delivery_outcomes,
    hourly_metrics,
    compute_loads,
)
from tiffin.plans.orders import get_lifecycle_events
from tiffin.sources.lake import Lake
from tiffin.sources.table import Table

RESTAURANT_FEATURES = "serving/restaurant_features"
DRIVER_LOOKUP = "serving/driver_lookup"
RESTAURANT_LOOKUP = "serving/restaurant_lookup"


def current_on_time_rates(silver: DataFrame) -> DataFrame:
    """Return the recent ``on_time_rate`` of each restaurant with deliveries; null if none has a quoted ETA."""
    recent_deliveries = get_top_n_per_key(
        delivery_outcomes(silver),
        ["restaurant_id"],
        DELIVERY_ORDER,
        ON_TIME_LOOKBACK_ROWS,
    )
    return recent_deliveries.groupBy("restaurant_id").agg(
        avg("on_time").alias("on_time_rate")
    )


def current_restaurant_features(silver: DataFrame) -> DataFrame:
    """Return each restaurant's open order count, on-time rate and latest hourly metrics."""
    metrics = hourly_metrics(
        silver.filter(isnotnull("restaurant_id")), {"last_event_ts": F.max("event_ts")}
    )
    events = get_lifecycle_events(silver).select(
        "order_id", "restaurant_id", "status", "event_ts", "step"
    )
    open_orders = get_latest_per_key(events, ["order_id"], ["event_ts", "step"]).filter(
        status_is(*RESTAURANT_OPEN_STATUSES)
    )
    restaurants = (
        get_latest_per_key(metrics, ["restaurant_id"], ["window_start"])
        .join(
            open_orders.groupBy("restaurant_id").agg(count("*").alias("open_orders")),
            "restaurant_id",
            "left",
        )
        .join(current_on_time_rates(silver), "restaurant_id", "left")
    )
    return restaurants.fillna(
        {"open_orders": 0, "on_time_rate": DEFAULT_ON_TIME_RATE}
    ).selectExpr(
        "restaurant_id",
        "last_event_ts",
        "open_orders",
        "on_time_rate",
        "cancel_rate AS recent_cancel_rate",
        "avg_eta_minutes AS recent_avg_eta",
    )


def publish_restaurant_features(lake: Lake, silver: DataFrame) -> Table:
    """Overwrite the serving table of current restaurant features."""
    table = lake.table(RESTAURANT_FEATURES, keys=("restaurant_id",))
    table.overwrite(current_restaurant_features(silver))
    return table


def publish_lookups(lake: Lake, silver: DataFrame) -> None:
    """Overwrite the driver and restaurant lookup tables used to enrich streams with Gold features."""
    rates = current_on_time_rates(silver).withColumnRenamed(
        "on_time_rate", "restaurant_on_time_rate_rolling"
    )
    driver_load, restaurant_backlog = compute_loads(silver)
    lake.table(DRIVER_LOOKUP).overwrite(driver_load)
    lake.table(RESTAURANT_LOOKUP).overwrite(
        restaurant_backlog.join(rates, "restaurant_id", "full")
    )
