"""The scheduled refresh job: quality gate, Gold, marts and mart tests."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tiffin.jobs.gold import GATE_STEP, build_gated_gold, refresh_changed_hours
from tiffin.jobs.marts import (
    advance_feature_mart,
    build_daily_mart,
    update_feature_mart,
)
from tiffin.operators.frames import create_small_df, union_by_name
from tiffin.operators.overlap import run_concurrently
from tiffin.quality.gate import (
    QualityError,
    check_marts,
    check_silver,
    flatten_table_results,
    raise_on_failed_checks,
)
from tiffin.sources.lake import Lake

TEST_STEP = "mart_tests"
_STEP_FIELDS = {
    "step_no": "int",
    "step_name": "string",
    "outcome": "string",
    "amount": "bigint",
}


def refresh(
    lake: Lake,
    at: datetime | str | None = None,
    silver: DataFrame | None = None,
    look_back: timedelta = timedelta(0),
) -> None:
    """Refresh all tables downstream of Silver, or raise a ``QualityError`` naming the failed step and checks.

    ``at`` is the quality gate's reference time, ``silver`` overrides the lake's Silver table, and
    ``look_back`` lets the feature mart pick up late-arriving events. Each table update is atomic and
    driven only by Silver's contents, so an interrupted run is safe to retry.
    """
    build_gated_gold(lake, at, silver)
    _write_and_test_marts(lake, partial(update_feature_mart, lake, look_back))


def refresh_changes(
    lake: Lake, at: datetime | str | None = None, look_back: timedelta = timedelta(0)
) -> None:
    """Incrementally refresh a lake that is too large to rebuild every half hour.

    Requires a prior full refresh. The hourly metrics and both marts match the output of ``refresh``, but
    only changed days and new events are processed. The Gold feature table is skipped until the next full
    refresh, because each of its rows depends on all the others.
    """
    commit = lake.silver.last_commit()
    silver = lake.silver.read(commit)
    raise_on_failed_checks(GATE_STEP, check_silver(silver, at))
    refresh_changed_hours(lake, up_to=commit)
    _write_and_test_marts(lake, partial(advance_feature_mart, lake, silver, look_back))


def _write_and_test_marts(lake: Lake, write_feature_mart: Callable[[], None]) -> None:
    run_concurrently(lake.spark, write_feature_mart, partial(build_daily_mart, lake))
    raise_on_failed_checks(TEST_STEP, flatten_table_results(check_marts(lake)))


@dataclass(frozen=True)
class RefreshOutcome:
    """The result of a lake refresh."""

    lake: Lake
    error: QualityError | None

    def failed_checks(self, step: str) -> list[str]:
        return (
            self.error.failed_checks if self.error and self.error.step == step else []
        )

    @property
    def gate_passed(self) -> bool:
        return not self.failed_checks(GATE_STEP)

    def steps(self) -> DataFrame:
        """Return one row per step, where ``amount`` is the failed check count or the table's current row count."""
        tables = {
            "restaurant_ops_metrics": self.lake.hourly_metrics,
            "eta_model_features": self.lake.eta_features,
            "fct_eta_features": self.lake.feature_mart,
            "dim_restaurant_daily_performance": self.lake.daily_mart,
        }
        results = {GATE_STEP: self._checked(GATE_STEP)}
        if self.gate_passed:
            count_dfs = [
                table.read().agg(lit(name).alias("name"), F.count("*"))
                for name, table in tables.items()
            ]
            results |= {
                name: ("ok", count)
                for name, count in union_by_name(*count_dfs).collect()
            }
            results[TEST_STEP] = self._checked(TEST_STEP)
        names = [GATE_STEP, *tables, TEST_STEP]
        rows = [
            (step_no, name, *results.get(name, ("skipped", None)))
            for step_no, name in enumerate(names, start=1)
        ]
        return create_small_df(self.lake.spark, rows, _STEP_FIELDS)

    def _checked(self, step: str) -> tuple[str, int]:
        failure_count = len(self.failed_checks(step))
        return "failed" if failure_count else "ok", failure_count


def try_refresh(
    lake: Lake, at: datetime | str | None = None, silver: DataFrame | None = None
) -> RefreshOutcome:
    """Run ``refresh`` and report failed checks in the returned outcome instead of raising."""
    try:
        refresh(lake, at, silver)
    except QualityError as error:
        return RefreshOutcome(lake, error)
    return RefreshOutcome(lake, None)
