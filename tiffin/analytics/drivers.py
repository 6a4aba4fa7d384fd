"""Driver reports: utilization, and markets of restaurants that share drivers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    split,
    struct,
    timestamp_micros,
    unix_micros,
)

from tiffin.domain import ACCEPTED, CANCELED, DELIVERED
from tiffin.functions.times import DAY, MINUTE, floor_to, to_micros, utc_date
from tiffin.operators.components import with_components
from tiffin.operators.joins import lookup_join
from tiffin.operators.ordered import with_running_aggregates
from tiffin.plans.orders import pivot_by_order
from tiffin.sources.scratch import materialize


def daily_utilization(silver: DataFrame) -> DataFrame:
    """Compute busy minutes, minutes with concurrent orders and peak load per driver and UTC day.

    An assignment runs from acceptance to the order's first terminal event and is split at midnight.
    A sweep line over the start and end times avoids pairwise comparison of overlapping assignments.
    """
    orders = pivot_by_order(
        silver,
        driver_id=(ACCEPTED, "driver_id"),
        accepted_ts=(ACCEPTED, "event_ts"),
        delivered_ts=(DELIVERED, "event_ts"),
        canceled_ts=(CANCELED, "event_ts"),
    )
    start_micros = unix_micros("accepted_ts")
    end_micros = unix_micros(least("delivered_ts", "canceled_ts"))
    day_starts = sequence(
        unix_micros(floor_to("accepted_ts", DAY)), end_micros - 1, lit(to_micros(DAY))
    )
    daily_assignments = orders.filter(
        isnotnull("driver_id") & (end_micros > start_micros)
    ).withColumn("midnight", explode(day_starts))

    def make_endpoint(time_micros: Column, load_delta: int) -> Column:
        offset_in_day = least(
            greatest(time_micros - col("midnight"), lit(0)), lit(to_micros(DAY))
        )
        return struct(offset_in_day.alias("time"), lit(load_delta).alias("change"))

    group_keys = ["driver_id", "work_date"]
    endpoints = daily_assignments.select(
        "driver_id",
        utc_date(timestamp_micros("midnight")).alias("work_date"),
        "order_id",
        inline(array(make_endpoint(start_micros, 1), make_endpoint(end_micros, -1))),
    )
    # Ends sort before starts at the same timestamp, so back-to-back assignments do not overlap.
    running_load = with_running_aggregates(
        endpoints,
        group_keys,
        ["time", "change", "order_id"],
        sums={"load": col("change")},
    )

    def sum_minutes_at_load(min_load: int) -> Column:
        """Sum the minutes with load >= ``min_load``: the times it drops below that, minus the times it reaches it."""
        return F.sum(
            expr(f"time * (int(load - change >= {min_load}) - int(load >= {min_load}))")
        ) / to_micros(MINUTE)

    return running_load.groupBy(*group_keys).agg(
        count_if(col("change") == 1).alias("assignments"),
        sum_minutes_at_load(min_load=1).alias("busy_minutes"),
        sum_minutes_at_load(min_load=2).alias("stacked_minutes"),
        F.max("load").alias("peak_orders"),
    )


def markets(silver: DataFrame) -> DataFrame:
    """Assign each restaurant and driver to a market: a connected component linked by shared events.

    The market ID is its lexicographically smallest member, formatted as ``member_type:member_id``.
    """
    pairs = silver.select("restaurant_id", "driver_id").distinct()
    edges = materialize(
        pairs.selectExpr(
            "'restaurant:' || restaurant_id AS a", "'driver:' || driver_id AS b"
        ),
        "links",
    )
    nodes = edges.select(
        explode(array_compact(array("a", "b"))).alias("node")
    ).distinct()
    node_parts = split("node", ":", limit=2)
    members = with_components(nodes, edges).withColumns(
        {"member_type": node_parts[0], "member_id": node_parts[1]}
    )
    summaries = members.groupBy("component").agg(
        F.min("node").alias("market_id"),
        count_if(col("member_type") == "restaurant").alias("market_restaurants"),
        count_if(col("member_type") == "driver").alias("market_drivers"),
    )
    return lookup_join(
        members, materialize(summaries, "markets"), ["component"], ["node"]
    ).drop("node", "component")
