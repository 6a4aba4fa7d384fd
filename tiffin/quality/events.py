"""Cross-row audits of Silver: lifecycle violations, ingestion stalls, volume anomalies and inconsistent IDs."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    lower,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tiffin.domain import (
    CANCELED,
    CREATED,
    DELIVERED,
    DELIVERY_SEQUENCE,
    LIFECYCLE,
    STEP_KEY,
    status_is,
)
from tiffin.functions.geo import great_circle_km, is_valid_position
from tiffin.functions.times import (
    DAY,
    HOUR,
    ceil_to,
    elapsed,
    floor_to,
    to_micros,
    shift_timestamp,
    utc_date,
)
from tiffin.functions.values import matching_condition_names, sum_where
from tiffin.operators.joins import null_safe_join
from tiffin.operators.ordered import with_rolling_aggregates
from tiffin.plans.gold import HOUR_KEY, with_hour
from tiffin.plans.orders import value_at_status
from tiffin.quality.expectations import lag_minutes
from tiffin.quality.gate import MAX_LAG_MINUTES

REFRESH_INTERVAL = timedelta(minutes=30)
_COMPARED_STRING_COLUMNS = (
    "status",
    "restaurant_id",
    "driver_id",
    "customer_id",
    "order_id",
)


def broken_lifecycles(silver: DataFrame) -> DataFrame:
    """Return one row per order and violated lifecycle rule. Being in progress is not a violation."""
    orders = silver.groupBy("order_id").agg(
        F.min("event_ts").alias("first_event_ts"),
        *(value_at_status(status).alias(status) for status in LIFECYCLE),
        bool_or(isnull("status") | ~status_is(*LIFECYCLE)).alias("unknown_status"),
        bool_or(status_is(*DELIVERY_SEQUENCE[1:]) & isnull("driver_id")).alias(
            "no_driver"
        ),
        expr(
            "min(restaurant_id) <> max(restaurant_id) OR min(customer_id) <> max(customer_id)"
        ).alias("mixed"),
    )
    status_pairs = [*combinations(DELIVERY_SEQUENCE, 2), (CREATED, CANCELED)]
    violations = {
        "unknown_status": col("unknown_status"),
        "missing_step": reduce(
            or_, (isnull(earlier) & isnotnull(later) for earlier, later in status_pairs)
        ),
        "time_reversed": reduce(
            or_, (col(later) < col(earlier) for earlier, later in status_pairs)
        ),
        "two_endings": isnotnull(DELIVERED) & isnotnull(CANCELED),
        "no_driver": col("no_driver"),
        "mixed_parties": col("mixed"),
    }
    return orders.select(
        "order_id",
        explode(matching_condition_names(violations)).alias("violation"),
        "first_event_ts",
    )


def past_freshness(
    silver: DataFrame,
    interval: timedelta = REFRESH_INTERVAL,
    max_lag_minutes: float = MAX_LAG_MINUTES,
) -> DataFrame:
    """Replay the quality gate's freshness check at every scheduled run in Silver's ingestion history."""
    arrivals = silver.groupBy(ceil_to("_ingested_at", interval).alias("check_ts")).agg(
        count("*").alias("new_rows"),
        F.max("event_ts").alias("newest"),
        F.max("_ingested_at").alias("last_landing"),
    )
    # An unpartitioned window is safe here: there is at most one row per run (48 a day by default).
    run_window = Window.orderBy("check_ts")
    idle_until = coalesce(
        unix_micros(lead("check_ts").over(run_window)) - 1, unix_micros("last_landing")
    )
    cumulative = arrivals.select(
        unix_micros("check_ts").alias("first_check"),
        idle_until.alias("quiet_until"),
        "new_rows",
        F.sum("new_rows").over(run_window).alias("rows_seen"),
        F.max("newest").over(run_window).alias("latest_event_ts"),
    )
    checks = cumulative.filter("first_check <= quiet_until").withColumn(
        "check",
        explode(sequence("first_check", "quiet_until", lit(to_micros(interval)))),
    )
    lag = lag_minutes("latest_event_ts", timestamp_micros("check"))
    return checks.select(
        timestamp_micros("check").alias("check_ts"),
        "rows_seen",
        when(col("check") == col("first_check"), col("new_rows"))
        .otherwise(0)
        .alias("new_rows"),
        "latest_event_ts",
        lag.alias("lag_minutes"),
        (lag <= max_lag_minutes).alias("passed"),
    )


def hour_settling(
    silver: DataFrame, delays_hours: Sequence[int] = (0, 1, 6, 24, 48, 96)
) -> DataFrame:
    """Report, per day, how much data had yet to arrive at each delay after a restaurant's hourly window ended.

    Late-arriving events keep changing windows that Gold has already published. This shows how long a
    metric should be treated as provisional, and what lookback the incremental mart needs.
    """
    lateness = elapsed("window_start", "_ingested_at", HOUR) - 1
    hourly = (
        with_hour(silver)
        .groupBy(*HOUR_KEY)
        .agg(
            count("*").alias("events"),
            array(*(count_if(lateness > delay) for delay in delays_hours)).alias(
                "pending"
            ),
        )
    )
    pending_by_delay = hourly.select(
        "window_start", "events", posexplode("pending").alias("place", "pending")
    )
    delay = lit(list(delays_hours))[col("place")]
    return pending_by_delay.groupBy(
        utc_date("window_start").alias("event_date"), delay.alias("wait_hours")
    ).agg(
        count("*").alias("restaurant_hours"),
        count_if(col("pending") > 0).alias("unsettled_hours"),
        F.sum("events").alias("events"),
        F.sum("pending").alias("pending_events"),
        (F.sum("pending") / F.sum("events")).alias("pending_share"),
    )


def volume_anomalies(
    silver: DataFrame, history_days: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Score each restaurant's hourly count of new orders against the same hour on previous days.

    Each count is exploded into the later windows whose baseline it contributes to. This surfaces hours
    with expected orders but no actual ones, without a cross join of all restaurants and hours.
    """
    created = silver.filter(status_is(CREATED) & isnotnull("restaurant_id"))
    counts = with_hour(created).groupBy(*HOUR_KEY).agg(count("*").alias("orders"))
    shifted_counts = counts.withColumn(
        "days_ahead", explode(sequence(lit(0), lit(history_days)))
    ).withColumn(
        "window_start", shift_timestamp("window_start", DAY, col("days_ahead"))
    )
    scoring_start = shift_timestamp(
        floor_to(F.min("event_ts"), HOUR), DAY, history_days
    )
    scoring_range = silver.agg(
        struct(scoring_start.alias("first"), F.max("event_ts").alias("last"))
    ).scalar()
    hourly = (
        shifted_counts.filter(
            col("window_start").between(scoring_range["first"], scoring_range["last"])
        )
        .groupBy(*HOUR_KEY)
        .agg(
            sum_where(col("days_ahead") == 0, "orders").alias("order_count"),
            (sum_where(col("days_ahead") > 0, "orders") / history_days).alias(
                "expected_count"
            ),
        )
    )
    score = expr("(order_count - expected_count) / sqrt(expected_count + 1)")
    return hourly.withColumns({"score": score, "anomalous": F.abs(score) > threshold})


def position_jumps(
    silver: DataFrame, max_speed_kmh: float = 150.0, min_km: float = 1.0
) -> DataFrame:
    """Return driver positions that imply a speed above ``max_speed_kmh`` since the previous position.

    These suggest a bad GPS fix, a shared account or clock skew, and distort ride time and supply metrics.
    Jumps below ``min_km`` are treated as noise.
    """
    driver_events = silver.filter(
        status_is(*DELIVERY_SEQUENCE[1:]) & isnotnull("driver_id") & is_valid_position()
    )
    positions = driver_events.select("driver_id", *STEP_KEY, "event_ts", "lat", "lng")
    previous_position_agg = {
        "before": first(struct("order_id", "event_ts", "lat", "lng"))
    }
    movements = with_rolling_aggregates(
        positions,
        ["driver_id"],
        ["event_ts", *STEP_KEY],
        previous_position_agg,
        1,
        include_current=False,
    ).select(
        "driver_id",
        *STEP_KEY,
        "event_ts",
        col("before.order_id").alias("previous_order_id"),
        great_circle_km("before.lat", "before.lng", "lat", "lng").alias("distance_km"),
        elapsed("before.event_ts", "event_ts").alias("minutes"),
    )
    return movements.filter(
        col("distance_km")
        > greatest(lit(min_km), col("minutes") * (max_speed_kmh / 60))
    )


def spelling_variants(
    silver: DataFrame, columns: Sequence[str] = _COMPARED_STRING_COLUMNS
) -> DataFrame:
    """Return values that differ from a more frequent value only by case or surrounding whitespace.

    All jobs compare strings exactly, so each variant splits a restaurant, driver or customer across keys,
    or excludes a status from the metrics. On a frequency tie, the spelling that sorts last is canonical.
    """
    values = silver.unpivot([], list(columns), "column_name", "spelling").filter(
        isnotnull("spelling")
    )
    value_counts = values.groupBy("column_name", "spelling").agg(
        count("*").alias("row_count")
    )
    normalized = value_counts.withColumn(
        "plain", lower(btrim("spelling", lit(" \t\r\n")))
    )
    key_columns = ["column_name", "plain"]
    canonical = normalized.groupBy(*key_columns).agg(
        F.max(struct("row_count", "spelling")).alias("usual"),
        count("*").alias("spellings"),
    )
    variants = null_safe_join(
        normalized,
        canonical.filter("spellings > 1").select(*key_columns, "usual"),
        key_columns,
        "inner",
    )
    return variants.filter("spelling <> usual.spelling").selectExpr(
        "column_name",
        "spelling",
        "row_count",
        "usual.spelling AS usual_spelling",
        "usual.row_count AS usual_rows",
    )
