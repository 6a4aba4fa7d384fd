"""Backtest correcting each restaurant's delivery quotes with a linear regression that is refitted nightly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, zeroifnull

from tiffin.functions.times import utc_date
from tiffin.operators.frames import union_by_name
from tiffin.operators.joins import lookup_join
from tiffin.plans.orders import get_completed_deliveries
from tiffin.sources.scratch import materialize

_RESTAURANT_DAY_KEY = ["restaurant_id", "test_date"]

# Sufficient statistics for least-squares regression. Integer quotes are cast to decimal to keep their sums exact.
_SUFFICIENT_STAT_EXPRS = {
    "n": "1",
    "x": "CAST(quote AS decimal(10))",
    "xx": "CAST(quote AS decimal(10)) * quote",
    "y": "minutes",
    "xy": "quote * minutes",
}


def quote_correction_errors(
    silver: DataFrame, min_training_rows: int = 20
) -> DataFrame:
    """Return the mean absolute error of the corrected and original quotes per restaurant and day.

    Each day's regression is fitted on all deliveries completed before that day. With too few rows or
    only one distinct quote, quotes are left uncorrected. All fits are derived from cumulative sums over
    one row per restaurant and day, so the history is scanned once rather than once per fit.
    """
    deliveries = materialize(
        get_completed_deliveries(silver)
        .dropna(subset=["restaurant_id", "quote"])
        .drop("driver_id"),
        "known",
    )
    test_rows = deliveries.withColumn("test_date", utc_date("created_ts"))
    training_rows = deliveries.select(
        "restaurant_id",
        date_add(utc_date("delivered_ts"), 1).alias("test_date"),
        *(F.expr(expr).alias(name) for name, expr in _SUFFICIENT_STAT_EXPRS.items()),
    )
    daily_stats = (
        union_by_name(training_rows, test_rows.select(*_RESTAURANT_DAY_KEY))
        .groupBy(*_RESTAURANT_DAY_KEY)
        .agg(*(F.sum(name).alias(name) for name in _SUFFICIENT_STAT_EXPRS))
    )
    cumulative_window = Window.partitionBy("restaurant_id").orderBy("test_date")
    cumulative_stats = daily_stats.select(
        *_RESTAURANT_DAY_KEY,
        *(
            zeroifnull(F.sum(name).over(cumulative_window)).alias(name)
            for name in _SUFFICIENT_STAT_EXPRS
        ),
    )
    coefficients = cumulative_stats.selectExpr(
        *_RESTAURANT_DAY_KEY,
        "n AS training_rows",
        f"n >= {min_training_rows} AND n * xx > x * x AS fitted",
        "if(fitted, (n * xy - x * y) / (n * xx - x * x), 1) AS slope",
        "if(fitted, (y - slope * x) / n, 0) AS intercept",
    )
    daily_errors = (
        lookup_join(
            test_rows,
            materialize(coefficients, "lines"),
            _RESTAURANT_DAY_KEY,
            ["created_ts"],
        )
        .groupBy(*_RESTAURANT_DAY_KEY, "training_rows", "fitted")
        .agg(
            count("*").alias("test_rows"),
            F.expr("avg(abs(intercept + slope * quote - minutes)) AS model_mae"),
            F.expr("avg(abs(quote - minutes)) AS quote_mae"),
        )
    )
    return daily_errors.select(
        *_RESTAURANT_DAY_KEY,
        "training_rows",
        "test_rows",
        "fitted",
        "model_mae",
        "quote_mae",
    )
