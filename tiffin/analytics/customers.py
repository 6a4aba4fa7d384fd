"""Customer reports: cohort retention and active customer counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    expr,
    first,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    min_by,
    struct,
    unix_date,
    weekday,
)

from tiffin.domain import CANCELED, CREATED
from tiffin.functions.sketches import distinct_sketch
from tiffin.functions.times import utc_date
from tiffin.plans.orders import pivot_by_order
from tiffin.sources.lake import Lake

CUSTOMER_SKETCHES = "gold/customer_sketches"


def weekly_retention(silver: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the first order's week and whether it was canceled."""
    orders = pivot_by_order(
        silver,
        customer_id=(CREATED, "customer_id"),
        created_ts=(CREATED, "event_ts"),
        canceled_ts=(CANCELED, "event_ts"),
    ).filter(isnotnull("created_ts"))
    order_date = utc_date("created_ts")
    customer_weeks = orders.groupBy(
        "customer_id", date_sub(order_date, weekday(order_date)).alias("week")
    ).agg(
        count("*").alias("orders"),
        min_by(isnotnull("canceled_ts"), struct("created_ts", "order_id")).alias(
            "began_canceled"
        ),
    )
    # Each window partition has at most one row per week, regardless of the customer's order volume.
    customer_window = Window.partitionBy("customer_id").orderBy("week")
    with_cohort = customer_weeks.withColumns(
        {
            "cohort_week": first("week").over(customer_window),
            "first_canceled": first("began_canceled").over(customer_window),
        }
    )
    cohort_keys = ["cohort_week", "first_canceled"]
    activity = with_cohort.groupBy(
        *cohort_keys, expr("int(datediff(week, cohort_week) div 7) AS weeks_since")
    ).agg(count("*").alias("active_customers"), F.sum("orders").alias("order_count"))
    cohort_size = first("active_customers").over(
        Window.partitionBy(*cohort_keys).orderBy("weeks_since")
    )
    return activity.select(
        *cohort_keys,
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "order_count",
        (col("active_customers") / cohort_size).alias("retention_rate"),
    )


def daily_customer_sketches(silver: DataFrame) -> DataFrame:
    """Compute the event count and an HLL sketch of distinct ``customers`` per restaurant and day.

    Sketches have a bounded size and merge without double counting, so once they are stored,
    any date range can be queried without rescanning Silver.
    """
    return silver.groupBy(
        "restaurant_id", utc_date("event_ts").alias("order_date")
    ).agg(
        count("*").alias("row_count"), distinct_sketch("customer_id").alias("customers")
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct customers per restaurant from the daily sketches."""
    trailing_week_window = (
        Window.partitionBy("restaurant_id")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "restaurant_id",
        "order_date",
        "row_count",
        hll_sketch_estimate("customers").alias("day_customers"),
        hll_sketch_estimate(
            hll_union_agg("customers").over(trailing_week_window)
        ).alias("week_customers"),
    )


def publish_active_customers(lake: Lake, silver: DataFrame) -> DataFrame:
    """Overwrite the daily sketch table and compute ``active_customers`` from it."""
    sketch_table = lake.table(CUSTOMER_SKETCHES)
    sketch_table.overwrite(daily_customer_sketches(silver))
    return active_customers(sketch_table.read())
