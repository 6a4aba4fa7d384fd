"""Data quality expectations, evaluated in as few table scans as possible.

Each unique key requires one grouped aggregation. Ungrouped expectations are observed during the first key's scan,
or share a single scan if there are no uniqueness checks. Only one metric per expectation is collected.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    inline,
    isnull,
    lit,
    struct,
    unix_seconds,
    zeroifnull,
)

from tiffin.operators.frames import union_by_name
from tiffin.operators.joins import lookup_join
from tiffin.sources.scratch import materialize

_KEY_COUNT_COLUMN = "_copies"
_OBSERVATION_NAME = "expectations"


@dataclass(frozen=True)
class CheckResult:
    """The result of evaluating one expectation."""

    name: str
    passed: bool
    observed: float | None
    detail: str

    def __str__(self) -> str:
        return f"{'PASS' if self.passed else 'FAIL'} {self.name}: {self.detail}"


class Expectation(ABC):
    """Base class for checks that compute and validate one table metric, by default a violation count."""

    @property
    @abstractmethod
    def name(self) -> str:
        """An identifier made up of the expectation type and its columns."""

    @property
    def grouped_by(self) -> tuple[str, ...]:
        """The grouping columns. If non-empty, ``measure`` runs on the row counts per key."""
        return ()

    @abstractmethod
    def measure(self) -> Column:
        """Return the aggregate expression that computes the metric."""

    @abstractmethod
    def detail(self, observed: float | None) -> str:
        """Return a human-readable description of the observed metric."""

    def passes(self, observed: float | None) -> bool:
        return observed == 0

    def judge(self, observed: float | None) -> CheckResult:
        return CheckResult(
            self.name, self.passes(observed), observed, self.detail(observed)
        )


class RowExpectation(Expectation):
    """An expectation evaluated independently for each row."""

    @abstractmethod
    def violated(self) -> Column:
        """Return a condition that is true for rows violating the expectation."""

    def measure(self) -> Column:
        return count_if(self.violated())


@dataclass(frozen=True)
class NotNull(RowExpectation):
    """Expect the column to contain no nulls."""

    column: str

    @property
    def name(self) -> str:
        return f"not_null:{self.column}"

    def violated(self) -> Column:
        return isnull(self.column)

    def detail(self, observed: float) -> str:
        return f"{observed:.0f} null rows in {self.column}"


@dataclass(frozen=True)
class Between(RowExpectation):
    """Expect values within inclusive bounds. Nulls pass, and a bound of None means unbounded."""

    column: str
    low: float | None
    high: float | None
    kind: str = "between"

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.column}"

    def violated(self) -> Column:
        return (col(self.column) < lit(self.low)) | (col(self.column) > lit(self.high))

    def detail(self, observed: float) -> str:
        return (
            f"{observed:.0f} rows outside [{self.low}, {self.high}] for {self.column}"
        )


@dataclass(frozen=True)
class Unique(Expectation):
    """Expect the columns to form a unique key. Counts rows beyond the first per key; nulls compare equal."""

    columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"unique:{'+'.join(self.columns)}"

    @property
    def grouped_by(self) -> tuple[str, ...]:
        return self.columns

    def measure(self) -> Column:
        return zeroifnull(F.sum(col(_KEY_COUNT_COLUMN) - 1))

    def detail(self, observed: float) -> str:
        return f"{observed:.0f} duplicate values in {'+'.join(self.columns)}"

    def violating_rows(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is duplicated."""
        # Wrap the key in a struct to make the join null-safe.
        key_struct = struct(*self.columns).alias("_values")
        duplicate_keys = materialize(
            _count_rows_per_key(rows, self.columns)
            .filter(col(_KEY_COUNT_COLUMN) > 1)
            .select(key_struct),
            "repeated",
        )
        return lookup_join(
            rows.select("*", key_struct),
            duplicate_keys,
            ["_values"],
            rows.columns,
            "inner",
        ).drop("_values")


@dataclass(frozen=True)
class UniqueValues(Unique):
    """Expect uniqueness as warehouse tests define it. Counts distinct duplicated keys, ignoring nulls."""

    def measure(self) -> Column:
        all_not_null = expr(
            " AND ".join(f"`{column}` IS NOT NULL" for column in self.columns)
        )
        return count_if(all_not_null & (col(_KEY_COUNT_COLUMN) > 1))

    def detail(self, observed: float) -> str:
        return f"{observed:.0f} values of {'+'.join(self.columns)} occur more than once"


@dataclass(frozen=True)
class Freshness(Expectation):
    """Expect the latest timestamp to be at most ``max_lag_minutes`` old, at second precision. An empty table fails.

    ``at`` is the reference time: a timestamp, the name of a column whose maximum is used,
    or None for the current time.
    """

    column: str
    max_lag_minutes: float
    at: datetime | str | None = None

    @property
    def name(self) -> str:
        return f"freshness:{self.column}"

    def measure(self) -> Column:
        if isinstance(self.at, str):
            check_ts = F.max(self.at)
        else:
            check_ts = current_timestamp() if self.at is None else lit(self.at)
        return lag_minutes(F.max(self.column), check_ts)

    def passes(self, observed: float | None) -> bool:
        return observed is not None and observed <= self.max_lag_minutes

    def detail(self, observed: float | None) -> str:
        if observed is None:
            return "no rows found"
        return (
            f"latest row is {observed:.1f} min old (max allowed {self.max_lag_minutes})"
        )


def lag_minutes(latest_ts: Column | str, check_ts: Column | str) -> Column:
    """Return the minutes from ``latest_ts`` to ``check_ts``, with both truncated to whole seconds."""
    return (unix_seconds(check_ts) - unix_seconds(latest_ts)) / 60


def evaluate(rows: DataFrame, expectations: Sequence[Expectation]) -> list[CheckResult]:
    """Return one result per expectation, in input order. A failed check does not stop the others."""
    metrics_by_grouping: dict[tuple[str, ...], dict[int, Column]] = {}
    for index, expectation in enumerate(expectations):
        metrics_by_grouping.setdefault(expectation.grouped_by, {})[
            index
        ] = expectation.measure().cast("double")

    observed = {}
    if () in metrics_by_grouping and len(metrics_by_grouping) > 1:
        key_columns = next(filter(None, metrics_by_grouping))
        observed = _collect_metrics_in_one_pass(
            rows,
            metrics_by_grouping[()],
            key_columns,
            metrics_by_grouping.pop(key_columns),
        )
        # Observed metrics double-count rows when Spark reruns a task. That cannot affect a maximum or a zero count,
        # so only failed expectations need to be recomputed.
        passed_indices = {
            index
            for index, value in observed.items()
            if expectations[index].passes(value)
        }
        metrics_by_grouping[()] = {
            index: metric
            for index, metric in metrics_by_grouping[()].items()
            if index not in passed_indices
        }
    if metric_dfs := [
        _measured(rows, key_columns, metrics)
        for key_columns, metrics in metrics_by_grouping.items()
        if metrics
    ]:
        observed.update(union_by_name(*metric_dfs).collect())
    return [
        expectation.judge(observed[index])
        for index, expectation in enumerate(expectations)
    ]


def _measured(
    rows: DataFrame, key_columns: Sequence[str], metrics: Mapping[int, Column]
) -> DataFrame:
    results = [
        struct(lit(index).alias("place"), metric.alias("observed"))
        for index, metric in metrics.items()
    ]
    input_df = _count_rows_per_key(rows, key_columns) if key_columns else rows
    return input_df.agg(array(*results).alias("results")).select(inline("results"))


def _collect_metrics_in_one_pass(
    rows: DataFrame,
    row_metrics: Mapping[int, Column],
    key_columns: Sequence[str],
    group_metrics: Mapping[int, Column],
) -> dict[int, float | None]:
    """Collect group metrics and observe row metrics in the same scan. Spark may omit row metrics for empty input."""
    observed_df = rows.observe(
        _OBSERVATION_NAME,
        *(metric.alias(str(index)) for index, metric in row_metrics.items()),
    )
    group_metrics_df = _measured(observed_df, key_columns, group_metrics)
    observed = dict(group_metrics_df.collect())
    # Read metrics from the query execution: an ``Observation`` would block forever if a busy listener bus dropped its event.
    metrics_option = (
        group_metrics_df._jdf.queryExecution().observedMetrics().get(_OBSERVATION_NAME)
    )
    if metrics_option.isDefined():
        observed |= {
            index: metrics_option.get().getAs(str(index)) for index in row_metrics
        }
    return observed


def _count_rows_per_key(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return rows.groupBy(*key_columns).agg(count("*").alias(_KEY_COUNT_COLUMN))
