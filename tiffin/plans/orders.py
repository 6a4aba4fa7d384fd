"""Order-level aggregations of Silver events, used as inputs to reports and models."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, first, when

from tiffin.domain import CREATED, DELIVERED, LIFECYCLE, lifecycle_rank, status_is
from tiffin.functions.times import elapsed


def get_lifecycle_events(silver: DataFrame) -> DataFrame:
    """Return events with a known status, adding the lifecycle rank as ``step``.

    Silver's unique key allows at most five such events per order, so window partitions stay small.
    """
    return silver.filter(status_is(*LIFECYCLE)).withColumn("step", lifecycle_rank())


def order_timeline_window() -> WindowSpec:
    """Return a per-order window for ``get_lifecycle_events``, sorted by event time, then lifecycle rank."""
    return Window.partitionBy("order_id").orderBy("event_ts", "step")


def value_at_status(status: str, column: str = "event_ts") -> Column:
    """Return an aggregate that takes ``column`` from an order's single event with ``status``, or null if absent."""
    return first(when(status_is(status), col(column)), ignorenulls=True)


def pivot_by_order(silver: DataFrame, **pivot_specs: tuple[str, str]) -> DataFrame:
    """Pivot to one row per order with any requested status. ``pivot_specs`` maps output names to (status, column).

    A single aggregation avoids one self-join per status.
    """
    events = silver.filter(
        status_is(*sorted({status for status, _ in pivot_specs.values()}))
    )
    return events.groupBy("order_id").agg(
        *(value_at_status(*spec).alias(name) for name, spec in pivot_specs.items())
    )


def get_completed_deliveries(
    silver: DataFrame, **pivot_specs: tuple[str, str]
) -> DataFrame:
    """Return orders delivered after they were created, with the duration in ``minutes``.

    The restaurant and ``quote`` come from the created event, and the driver from the delivered event.
    ``pivot_specs`` adds extra columns, as in ``pivot_by_order``.
    """
    orders = pivot_by_order(
        silver,
        restaurant_id=(CREATED, "restaurant_id"),
        quote=(CREATED, "eta_minutes"),
        created_ts=(CREATED, "event_ts"),
        driver_id=(DELIVERED, "driver_id"),
        delivered_ts=(DELIVERED, "event_ts"),
        **pivot_specs,
    )
    delivered = orders.filter(col("delivered_ts") > col("created_ts"))
    return delivered.withColumn("minutes", elapsed("created_ts", "delivered_ts"))
