"""Data quality checks for a refresh: the Silver quality gate, mart tests and Gold freshness checks."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, explode, lit, when

from tiffin.domain import STEP_KEY
from tiffin.functions.times import MINUTE, elapsed, shift_timestamp
from tiffin.operators.frames import union_by_name
from tiffin.operators.overlap import run_concurrently
from tiffin.quality.expectations import (
    Between,
    CheckResult,
    Freshness,
    NotNull,
    Unique,
    UniqueValues,
    evaluate,
)
from tiffin.sources.lake import Lake

log = logging.getLogger(__name__)

# Thresholds that Silver must meet before Gold is built from it.
ORDER_VALUE_RANGE = (0, 10000)
MAX_LAG_MINUTES = 60

FEATURE_MART_TESTS = (
    UniqueValues(("order_id",)),
    NotNull("order_id"),
    NotNull("eta_minutes"),
)
DAILY_MART_TESTS = (
    NotNull("restaurant_id"),
    Between("cancel_rate", 0, 1, kind="accepted_range"),
)


class QualityError(Exception):
    """Raised when a job step fails its data quality checks."""

    def __init__(self, step: str, failed_checks: Sequence[str]):
        super().__init__(f"{step} failed: {', '.join(failed_checks)}")
        self.step = step
        self.failed_checks = list(failed_checks)


def check_silver(
    silver_df: DataFrame,
    at: datetime | str | None = None,
    unique_key: Sequence[str] = STEP_KEY,
) -> list[CheckResult]:
    """Run the five Silver quality gate checks. ``at`` is the reference time passed to ``Freshness``.

    With ``order_id`` alone as the unique key, any order with more than one status fails the uniqueness check.
    """
    expectations = [
        NotNull("order_id"),
        NotNull("customer_id"),
        Unique(tuple(unique_key)),
        Between("order_value_usd", *ORDER_VALUE_RANGE),
        Freshness("event_ts", MAX_LAG_MINUTES, at),
    ]
    return evaluate(silver_df, expectations)


def check_marts(lake: Lake) -> dict[str, list[CheckResult]]:
    """Run the column tests on the stored marts and return the results keyed by mart name."""
    feature_results, daily_results = run_concurrently(
        lake.spark,
        partial(evaluate, lake.feature_mart.read(), FEATURE_MART_TESTS),
        partial(evaluate, lake.daily_mart.read(), DAILY_MART_TESTS),
    )
    return {
        "fct_eta_features": feature_results,
        "dim_restaurant_daily_performance": daily_results,
    }


def flatten_table_results(
    results: Mapping[str, Sequence[CheckResult]],
) -> list[CheckResult]:
    """Flatten per-table results into one list, prefixing each check name with its table name."""
    return [
        replace(result, name=f"{table}.{result.name}")
        for table in results
        for result in results[table]
    ]


def log_check_results(results: Sequence[CheckResult]) -> list[str]:
    """Log each result as PASS or FAIL and return the names of the failed checks."""
    for result in results:
        log.log(logging.INFO if result.passed else logging.WARNING, "%s", result)
    return [result.name for result in results if not result.passed]


def raise_on_failed_checks(step: str, results: Sequence[CheckResult]) -> None:
    """Log the results and raise a ``QualityError`` listing the failed checks, if any."""
    failed_checks = log_check_results(results)
    if failed_checks:
        raise QualityError(step, failed_checks)


def grade_gold_freshness(
    lake: Lake, at: datetime | None, delays_minutes: Sequence[int] = (0,)
) -> DataFrame:
    """Grade both Gold tables as pass, warn or error based on the age of their latest data.

    Each delay simulates a later check, showing how long the grade holds if no new data arrives.
    An empty table is graded as an error.
    """

    def get_max_loaded_at(
        name: str, df: DataFrame, column: str, warn_after: int, error_after: int
    ) -> DataFrame:
        return df.agg(F.max(column).alias("max_loaded_at")).withColumns(
            {
                "source_name": lit(name),
                "warn_after": lit(warn_after),
                "error_after": lit(error_after),
            }
        )

    sources_df = union_by_name(
        get_max_loaded_at(
            "eta_model_features",
            lake.eta_features.read(),
            "event_ts",
            warn_after=30,
            error_after=120,
        ),
        get_max_loaded_at(
            "restaurant_ops_metrics",
            lake.hourly_metrics.read(),
            "window_end",
            warn_after=90,
            error_after=240,
        ),
    )
    now = current_timestamp() if at is None else lit(at)
    age = elapsed("max_loaded_at", shift_timestamp(now, MINUTE, col("delay_minutes")))
    verdict = (
        when(age <= col("warn_after"), "pass")
        .when(age <= col("error_after"), "warn")
        .otherwise("error")
    )
    return sources_df.withColumn(
        "delay_minutes", explode(lit(list(delays_minutes)))
    ).select(
        "source_name",
        "delay_minutes",
        "max_loaded_at",
        age.alias("age_minutes"),
        verdict.alias("verdict"),
    )


def check_gold_freshness(lake: Lake, at: datetime | None = None) -> list[CheckResult]:
    """Return a freshness check result for each Gold table. A warning counts as a pass."""
    return [
        CheckResult(
            f"freshness:{row.source_name}",
            row.verdict != "error",
            row.age_minutes,
            (
                "no rows found"
                if row.age_minutes is None
                else f"{row.verdict} at {row.age_minutes:.1f} min old"
            ),
        )
        for row in grade_gold_freshness(lake, at).collect()
    ]
