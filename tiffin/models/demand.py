"""Forecast hourly order volume per restaurant for staffing and driver supply planning."""

from collections import Counter
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    posexplode,
    zeroifnull,
)

from tiffin.domain import CREATED, status_is
from tiffin.functions.times import HOUR, elapsed, shift_timestamp

HOURS_PER_WEEK = 168
# History is taken to start after this fraction of orders, so a few bad timestamps do not inflate its length.
_EARLY_OUTLIER_FRACTION = 0.005


def forecast_week_ahead(
    silver: DataFrame, start: datetime, half_life_weeks: float = 4
) -> DataFrame:
    """Return hourly forecast and actual order counts for the week beginning at ``start``.

    Each forecast is the restaurant's weekly volume multiplied by that hour's share of the week. Weekly
    volume is the order count before ``start`` divided by the observation period, both exponentially
    decayed. Hourly shares are pooled across restaurants because most have too few orders to estimate
    their own seasonality.
    """
    created_events = silver.filter(status_is(CREATED) & isnotnull("restaurant_id"))
    orders = created_events.select(
        "restaurant_id", floor(elapsed(lit(start), "event_ts", HOUR)).alias("hour")
    )
    hour = col("hour")
    decay = 0.5 ** (1 / half_life_weeks)
    history = dict(sorted(orders.filter(hour < 0).groupBy(hour).count().collect()))
    history_days = _count_history_days(history)
    shares = _compute_hour_of_week_shares(history, history_days)
    full_weeks, extra_days = divmod(history_days, 7)
    # Weight a partial week by the share of weekly orders it covers.
    weighted_history_weeks = (1 - decay**full_weeks) / (
        1 - decay
    ) + decay**full_weeks * sum(shares[HOURS_PER_WEEK - 24 * extra_days :])

    hourly_counts = (
        orders.filter(hour < HOURS_PER_WEEK)
        .groupBy("restaurant_id", "hour")
        .agg(count("*").alias("orders"))
    )
    weeks_ago = floor((-1 - hour) / HOURS_PER_WEEK)
    weighted_active_weeks = (1 - F.pow(lit(decay), F.max(weeks_ago) + 1)) / (1 - decay)
    weighted_observed_weeks = least(weighted_active_weeks, lit(weighted_history_weeks))
    weekly_volumes = (
        hourly_counts.filter(hour < 0)
        .groupBy("restaurant_id")
        .agg(
            (
                F.sum(col("orders") * F.pow(lit(decay), weeks_ago))
                / weighted_observed_weeks
            ).alias("weekly")
        )
    )
    forecast_hours = weekly_volumes.select(
        "restaurant_id", "weekly", posexplode(lit(shares)).alias("hour", "share")
    )
    return forecast_hours.join(
        hourly_counts.filter(hour >= 0), ["restaurant_id", "hour"], "left"
    ).select(
        "restaurant_id",
        shift_timestamp(lit(start), HOUR, hour).alias("window_start"),
        zeroifnull("orders").alias("actual_orders"),
        expr("weekly * share AS forecast_orders"),
    )


def _count_history_days(history: dict[int, int]) -> int:
    outlier_threshold = _EARLY_OUTLIER_FRACTION * sum(history.values())
    first_hour = next(
        (
            hour
            for hour, cumulative_orders in zip(history, accumulate(history.values()))
            if cumulative_orders > outlier_threshold
        ),
        -1,
    )
    return -(first_hour // 24)


def _compute_hour_of_week_shares(
    history: dict[int, int], history_days: int
) -> list[float]:
    """Return each hour's share of the week: day-of-week share times hour-of-day share, smoothed to avoid zeros.

    Each weekday is averaged over its occurrences in the history. Unobserved weekdays use the overall daily mean.
    """
    weekday_totals = Counter(range(7))
    hour_totals = Counter(range(24))
    for hour, order_count in history.items():
        weekday_totals[hour // 24 % 7] += order_count
        hour_totals[hour % 24] += order_count
    weekday_occurrences = Counter(day % 7 for day in range(-history_days, 0))
    daily_mean = sum(weekday_totals[day] for day in weekday_occurrences) / history_days
    weekday_means = [
        (
            weekday_totals[day] / weekday_occurrences[day]
            if day in weekday_occurrences
            else daily_mean
        )
        for day in range(7)
    ]
    return [
        weekday_means[hour // 24]
        / sum(weekday_means)
        * hour_totals[hour % 24]
        / hour_totals.total()
        for hour in range(HOURS_PER_WEEK)
    ]
