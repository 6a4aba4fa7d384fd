"""Restaurant reports: ETA accuracy, rolling volume and daily rankings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
)

from tiffin.domain import CANCELED, ON_TIME_MINUTES, OPEN_STATUSES, status_is
from tiffin.functions.times import HOUR, shift_timestamp, utc_date
from tiffin.operators.ordered import (
    median_of_ranked,
    with_rank,
    with_running_aggregates,
)
from tiffin.plans.gold import hourly_metrics
from tiffin.plans.orders import get_completed_deliveries


def quote_accuracy(silver: DataFrame) -> DataFrame:
    """Compare quoted ETAs with actual delivery times per restaurant, excluding deliveries without an ETA.

    The median is exact and selected by rank, to avoid collecting all of a restaurant's durations in one task.
    """

    def compute_rate(condition: Column) -> Column:
        return count_if(condition) / count("*")

    quoted_deliveries = (
        get_completed_deliveries(silver)
        .filter(isnotnull("quote"))
        .select("restaurant_id", "order_id", "minutes", "quote")
    )
    actual_minutes = col("minutes")
    quoted_minutes = col("quote")
    return (
        with_rank(quoted_deliveries, ["restaurant_id"], ["minutes", "order_id"])
        .groupBy("restaurant_id")
        .agg(
            count("*").alias("deliveries"),
            avg(actual_minutes - quoted_minutes).alias("bias_minutes"),
            avg(F.abs(actual_minutes - quoted_minutes)).alias("mae_minutes"),
            median_of_ranked("minutes").alias("median_minutes"),
            compute_rate(quoted_minutes <= ON_TIME_MINUTES).alias(
                "quoted_on_time_rate"
            ),
            compute_rate(actual_minutes <= ON_TIME_MINUTES).alias(
                "actual_on_time_rate"
            ),
            compute_rate(actual_minutes <= quoted_minutes).alias("kept_quote_rate"),
        )
    )


def quote_revisions(silver: DataFrame) -> DataFrame:
    """Compute the ETA change since checkout and the revised ETA's error, per restaurant and status.

    Every ETA covers the full time from creation to delivery, so the error should shrink with each
    status. An order is attributed to the restaurant on its creation event.
    """
    orders = get_completed_deliveries(
        silver, **{status: (status, "eta_minutes") for status in OPEN_STATUSES}
    )
    revisions = orders.unpivot(
        ["restaurant_id", "quote", "minutes"], list(OPEN_STATUSES), "status", "revised"
    )
    return (
        revisions.filter(isnotnull("revised"))
        .groupBy("restaurant_id", "status")
        .agg(
            count("*").alias("deliveries"),
            expr("avg(bigint(revised) - quote) AS revision_minutes"),
            expr("avg(minutes - revised) AS bias_minutes"),
            expr("avg(abs(minutes - revised)) AS mae_minutes"),
        )
    )


def rolling_metrics(silver: DataFrame, hours: int = 24) -> DataFrame:
    """Compute volume, cancellations and average order value per restaurant over the trailing ``hours``, sliding hourly.

    Events are pre-aggregated by hour, so hourly rows rather than raw events are exploded into windows.
    """
    hourly = hourly_metrics(silver, {"value": F.sum("order_value_usd")})
    exploded = hourly.withColumn("ahead", explode(sequence(lit(1), lit(hours))))
    return exploded.groupBy(
        "restaurant_id",
        shift_timestamp("window_start", HOUR, col("ahead")).alias("window_end"),
    ).agg(
        F.sum("order_count").alias("order_count"),
        F.sum("canceled_count").alias("canceled_count"),
        (F.sum("canceled_count") / F.sum("order_count")).alias("cancel_rate"),
        (F.sum("value") / F.sum("order_count")).alias("avg_order_value"),
        count("*").alias("active_hours"),
    )


def daily_leaders(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` restaurants by volume, with their share of daily volume and previous-day rank.

    Ties are broken by fewest cancellations, then by lowest restaurant ID.
    """
    restaurant_events = silver.filter(isnotnull("restaurant_id"))
    daily_totals = restaurant_events.groupBy(
        utc_date("event_ts").alias("order_date"), "restaurant_id"
    ).agg(
        count("*").alias("total_orders"),
        count_if(status_is(CANCELED)).alias("total_canceled"),
    )
    ranked = with_running_aggregates(
        daily_totals.withColumn("busiest_first", -col("total_orders")),
        ["order_date"],
        ["busiest_first", "total_canceled", "restaurant_id"],
        sums={"place": lit(1)},
        totals={"day_orders": col("total_orders")},
    )
    previous_day_ranks = ranked.selectExpr(
        "order_date + 1 AS order_date", "restaurant_id", "int(place) AS previous_rank"
    )
    top_restaurants = ranked.filter(col("place") <= top_n).join(
        previous_day_ranks, ["order_date", "restaurant_id"], "left"
    )
    return top_restaurants.selectExpr(
        "order_date",
        "int(place) AS day_rank",
        "restaurant_id",
        "total_orders",
        "total_canceled",
        "total_orders / day_orders AS day_share",
        "previous_rank",
    )
