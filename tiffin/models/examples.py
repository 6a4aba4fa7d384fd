"""Build training and scoring examples from order events and their eventual outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, when

from tiffin.domain import CANCELED, CREATED, DELIVERED, TERMINAL_STATUSES, status_is
from tiffin.functions.times import elapsed, period_number
from tiffin.models.event_model import EVENT_COLUMNS
from tiffin.plans.orders import value_at_status

RUSH_PERIOD = timedelta(minutes=30)


def with_outcomes(silver: DataFrame, *statuses: str) -> DataFrame:
    """Return events in the given open statuses with their order's ``delivered_ts`` and ``canceled_ts``.

    ``minutes`` is the time remaining until delivery, or null if no delivery followed the event.
    """
    # Silver's key allows at most one row per order for each of these statuses, so window partitions stay small.
    order_window = Window.partitionBy("order_id")
    events = silver.filter(status_is(*statuses, *TERMINAL_STATUSES)).select(
        *EVENT_COLUMNS,
        value_at_status(DELIVERED).over(order_window).alias("delivered_ts"),
        value_at_status(CANCELED).over(order_window).alias("canceled_ts"),
    )
    remaining_minutes = when(
        col("delivered_ts") > col("event_ts"), elapsed("event_ts", "delivered_ts")
    )
    return events.filter(status_is(*statuses)).withColumn("minutes", remaining_minutes)


def get_created_orders(silver: DataFrame) -> DataFrame:
    """Return order creation events with the ``with_outcomes`` columns and the restaurant load feature ``rush``.

    ``rush`` is ``log1p`` of the restaurant's new order count in the last completed half hour, so it
    does not leak information from after the order was created.
    """
    period = period_number("event_ts", RUSH_PERIOD)
    period_counts = (
        silver.filter(status_is(CREATED))
        .groupBy("restaurant_id", period.alias("closed"))
        .count()
    )
    lagged_load = period_counts.selectExpr(
        "restaurant_id", "closed + 1 AS period", "log1p(count) AS rush"
    )
    orders = with_outcomes(silver, CREATED).withColumn("period", period)
    return (
        orders.join(lagged_load, ["restaurant_id", "period"], "left")
        .fillna({"rush": 0.0})
        .drop("period")
    )
