"""Order-level reports: lifecycle, conversion funnel and stage durations."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    inline,
    isnotnull,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from tiffin.domain import (
    ACCEPTED,
    CANCELED,
    CREATED,
    DELIVERED,
    DELIVERY_SEQUENCE,
    LIFECYCLE,
    PICKED_UP,
    status_is,
)
from tiffin.functions.sketches import approx_percentiles
from tiffin.functions.times import elapsed, utc_date
from tiffin.plans.orders import (
    value_at_status,
    get_lifecycle_events,
    order_timeline_window,
)

# Maps each delivery stage to its start and end statuses.
STAGES = dict(zip(("accept", "pickup", "ride"), pairwise(DELIVERY_SEQUENCE)))


def lifecycle_snapshot(silver: DataFrame) -> DataFrame:
    """Return one row per order with its current status, status timestamps and stage durations in minutes."""

    def get_latest_non_null(column: str) -> Column:
        return max_by(column, when(isnotnull(column), struct("event_ts", "step")))

    timestamp_columns = {status: f"{status.lower()}_ts" for status in LIFECYCLE}
    orders = (
        get_lifecycle_events(silver)
        .groupBy("order_id")
        .agg(
            get_latest_non_null("restaurant_id").alias("restaurant_id"),
            get_latest_non_null("driver_id").alias("driver_id"),
            get_latest_non_null("status").alias("current_status"),
            get_latest_non_null("order_value_usd").alias("order_value_usd"),
            *(
                value_at_status(status).alias(name)
                for status, name in timestamp_columns.items()
            ),
        )
    )
    return orders.withColumns(
        {
            f"{stage}_minutes": elapsed(
                timestamp_columns[start], timestamp_columns[end]
            )
            for stage, (start, end) in STAGES.items()
        }
    )


def status_history(silver: DataFrame) -> DataFrame:
    """Return each order's status history as contiguous ``[valid_from, valid_to)`` intervals (SCD Type 2)."""
    order_window = order_timeline_window()
    return get_lifecycle_events(silver).select(
        "order_id",
        row_number().over(order_window).alias("version_no"),
        "status",
        "restaurant_id",
        "driver_id",
        col("event_ts").alias("valid_from"),
        lead("event_ts").over(order_window).alias("valid_to"),
        lead("status").over(order_window).alias("next_status"),
        lead("status").over(order_window).isNull().alias("is_current"),
    )


def daily_funnel(silver: DataFrame) -> DataFrame:
    """Compute funnel counts and cancellations by stage, per restaurant and order creation date.

    An order counts toward every step up to its furthest one, so missing intermediate events are tolerated.
    """
    orders = (
        get_lifecycle_events(silver)
        .groupBy("order_id")
        .agg(
            value_at_status(CREATED, "restaurant_id").alias("restaurant_id"),
            utc_date(value_at_status(CREATED)).alias("order_date"),
            F.max(when(status_is(*DELIVERY_SEQUENCE), col("step"))).alias("furthest"),
            bool_or(status_is(CANCELED)).alias("canceled"),
        )
    )
    accepted, picked_up, delivered = (
        col("furthest") > LIFECYCLE.index(status)
        for status in (ACCEPTED, PICKED_UP, DELIVERED)
    )
    canceled = col("canceled")
    return (
        orders.filter(isnotnull("order_date"))
        .groupBy("restaurant_id", "order_date")
        .agg(
            count("*").alias("created_orders"),
            count_if(accepted).alias("accepted_orders"),
            count_if(picked_up).alias("picked_up_orders"),
            count_if(delivered).alias("delivered_orders"),
            count_if(canceled & ~accepted).alias("canceled_unaccepted"),
            count_if(canceled & accepted & ~delivered).alias("canceled_underway"),
            count_if(~canceled & ~delivered).alias("open_orders"),
            (count_if(delivered) / count("*")).alias("delivery_rate"),
        )
    )


def performance_totals(silver: DataFrame) -> DataFrame:
    """Aggregate order-level (not event-level) metrics by restaurant and day, with all subtotals.

    Order attributes come from the first event. ``grain`` distinguishes subtotal nulls from null IDs.
    """
    event_struct = struct(
        "event_ts",
        "status",
        "restaurant_id",
        "customer_id",
        "order_value_usd",
        "eta_minutes",
    )
    orders = silver.groupBy("order_id").agg(
        F.min(event_struct).alias("first"),
        bool_or(status_is(CANCELED)).alias("canceled"),
    )
    orders_with_date = orders.select(
        "first.*", "canceled", utc_date("first.event_ts").alias("order_date")
    )
    totals = orders_with_date.cube("restaurant_id", "order_date").agg(
        grouping_id().cast("int").alias("rolled_up"),
        count("*").alias("order_count"),
        count_if("canceled").alias("canceled_count"),
        (count_if("canceled") / count("*")).alias("cancel_rate"),
        count_distinct("customer_id").alias("customer_count"),
        avg("order_value_usd").alias("avg_order_value"),
        avg("eta_minutes").alias("avg_eta_minutes"),
    )
    grain = lit(["restaurant_day", "restaurant", "day", "total"])[col("rolled_up")]
    return totals.select(grain.alias("grain"), "*").drop("rolled_up")


def stage_durations(silver: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 minutes per restaurant for each stage and the whole delivery.

    A stage is attributed to the restaurant on its start event. Negative durations are excluded.
    """
    events = silver.filter(status_is(*DELIVERY_SEQUENCE)).withColumn(
        "event", struct("restaurant_id", "event_ts")
    )
    orders = events.groupBy("order_id").agg(
        *(
            value_at_status(status, "event").alias(status)
            for status in DELIVERY_SEQUENCE
        )
    )
    stages = [
        struct(
            col(f"{start}.restaurant_id"),
            lit(stage).alias("stage"),
            elapsed(f"{start}.event_ts", f"{end}.event_ts").alias("minutes"),
        )
        for stage, (start, end) in {**STAGES, "total": (CREATED, DELIVERED)}.items()
    ]
    durations = orders.select(inline(array(*stages))).filter("minutes >= 0")
    return durations.groupBy("restaurant_id", "stage").agg(
        count("*").alias("order_count"), *approx_percentiles("minutes", (50, 90, 99))
    )
