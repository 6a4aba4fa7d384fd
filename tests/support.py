"""Test helpers for running DuckDB on a data directory and comparing results as multisets of rows."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tiffin.sources.extracts import BRONZE, MESSAGES, RULES, SILVER


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the extracts in a data directory and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in (MESSAGES, BRONZE, SILVER, RULES):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and count the input rows its tasks read."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, job))


def count_rows_written(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and count the rows its tasks write to files."""
    return sum(stage.outputRecords() for stage in _run_and_get_stages(spark, job))


def _run_and_get_stages(spark: SparkSession, job: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    job()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def get_last_physical_plan(spark: SparkSession) -> str:
    """Return the physical plan of the session's most recent execution, which may be a write."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )


def collect_dicts(rows: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only ``columns`` if given."""
    selected = rows.select(*columns) if columns else rows
    return sort_tuples(tuple(record.values()) for record in collect_dicts(selected))


def sort_tuples(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``tuples``, with nulls first."""
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ignore: Sequence[str] = (),
) -> None:
    """Assert that both inputs have the same columns in the same order, and the same multiset of rows.

    Floats are compared with a small tolerance. Columns in ``ignore`` are excluded from both sides.
    """
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    tables = [
        table.select([name for name in table.column_names if name not in ignore])
        for table in tables
    ]
    assert tables[0].column_names == tables[1].column_names
    left, right = (
        sort_tuples(tuple(row.values()) for row in table.to_pylist())
        for table in tables
    )
    for actual_row, expected_row in zip(left, right):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(left) == len(right), f"found {len(left)} rows, expected {len(right)}"


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot reorder otherwise distinct rows."""
    exact_keys = [
        (
            (0, 0)
            if value is None
            else (1, value.timestamp() if isinstance(value, datetime) else value)
        )
        for value in (0 if isinstance(value, float) else value for value in row)
    ]
    return exact_keys, [round(value, 6) for value in row if isinstance(value, float)]
