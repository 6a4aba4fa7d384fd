"""Tests for data quality expectations, stored rules, and audits that cannot be expressed in SQL."""

import math
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.builders import at, make_silver_row, make_df, make_silver_df
from tests.support import sort_tuples, collect_dicts, count_rows_read, tuples
from tiffin.jobs.gold import build_gold
from tiffin.jobs.refresh import refresh
from tiffin.quality import queries
from tiffin.quality.expectations import (
    Between,
    Freshness,
    NotNull,
    Unique,
    UniqueValues,
    evaluate,
)
from tiffin.quality.gate import (
    check_gold_freshness,
    check_marts,
    check_silver,
    grade_gold_freshness,
)
from tiffin.sources.extracts import BRONZE, RULES, SILVER, read


def test_each_expectation_counts_its_violations(spark):
    df = make_df(
        spark, [{"x": x} for x in (None, None, 0, 5, 5, 5, 10, 11)], {"x": "int"}
    )
    expectations = [
        NotNull("x"),
        Between("x", 0, 10),
        Between("x", None, 11),
        Unique(("x",)),
        UniqueValues(("x",)),
    ]
    assert [str(result) for result in evaluate(df, expectations)] == [
        "FAIL not_null:x: 2 null rows in x",
        "FAIL between:x: 1 rows outside [0, 10] for x",
        "PASS between:x: 0 rows outside [None, 11] for x",
        "FAIL unique:x: 3 duplicate values in x",
        "FAIL unique:x: 1 values of x occur more than once",
    ]


def test_freshness_truncates_timestamps_to_seconds(spark):
    silver_df = make_silver_df(
        spark, make_silver_row(when=at() + timedelta(milliseconds=100))
    )
    check_times = [
        at(60) + timedelta(milliseconds=999),
        at(60) + timedelta(seconds=1),
        at(-5),
        None,
    ]
    results = evaluate(
        silver_df, [Freshness("event_ts", 60, check_time) for check_time in check_times]
    )
    assert [result.passed for result in results] == [True, False, True, False]
    assert results[2].detail == "latest row is -5.0 min old (max allowed 60)"


def test_empty_table_fails_only_freshness(spark):
    failures = [
        str(result)
        for result in check_silver(make_silver_df(spark), "_ingested_at")
        if not result.passed
    ]
    assert failures == ["FAIL freshness:event_ts: no rows found"]


def test_quality_gate_and_mart_checks_scan_valid_tables_once(spark, lake):
    lake.silver.overwrite(
        make_silver_df(spark, *(make_silver_row(f"o{n}") for n in range(50)))
    )
    refresh(lake, at())
    assert count_rows_read(spark, lambda: check_silver(lake.silver.read(), at())) == 50
    assert count_rows_read(spark, lambda: check_marts(lake)) == 50 + 1


@pytest.mark.parametrize(
    ("steps", "nulls", "surplus"),
    [
        ([("a", None), (None, "a")], 1, 0),
        (
            [
                ("a", None),
                (None, "a"),
                (None, None),
                (None, None),
                ("", ""),
                ("", ""),
                ("", ""),
            ],
            3,
            3,
        ),
    ],
)
def test_quality_gate_counts_null_and_duplicate_keys_exactly(
    spark, steps, nulls, surplus
):
    invalid_row = make_silver_row(
        "odd", when=at(-9), customer_id=None, order_value_usd=-1.0, _ingested_at=at(7)
    )
    silver_df = make_silver_df(
        spark,
        invalid_row,
        *(make_silver_row(*key, order_value_usd=None) for key in steps),
    )
    assert [result.observed for result in check_silver(silver_df, "_ingested_at")] == [
        nulls,
        1,
        surplus,
        1,
        7,
    ]


def test_quality_gate_freshness_defaults_to_current_time(spark):
    future_df, stale_df = (
        make_silver_df(spark, make_silver_row(when=at(days=days)))
        for days in (100_000, -1000)
    )
    assert [
        check_silver(silver_df)[-1].passed for silver_df in (future_df, stale_df)
    ] == [True, False]


@pytest.mark.parametrize("values", [[], [None, None, 1], [None, None, 1, 1, 1, 2]])
def test_shared_scan_matches_individual_evaluation(spark, lake, values):
    table = lake.table("checked")
    table.overwrite(make_df(spark, [{"x": x} for x in values], {"x": "int"}))
    expectations = [
        UniqueValues(("x",)),
        NotNull("x"),
        Between("x", 2, None),
        Between("x", 0, 2),
    ]
    individual_results = [
        evaluate(table.read(), [expectation])[0] for expectation in expectations
    ]
    assert evaluate(table.read(), expectations) == individual_results


def test_gold_freshness_status_at_threshold_boundaries(spark, lake):
    build_gold(lake, make_silver_df(spark, make_silver_row()))
    freshness_df = grade_gold_freshness(
        lake, at(), [30, 31, 120, 121, 150, 151, 300, 301]
    )
    statuses = tuples(freshness_df, "source_name", "delay_minutes", "verdict")
    assert (
        " ".join(status for *_, status in statuses[:8])
        == "pass warn warn error error error error error"
    )
    assert (
        " ".join(status for *_, status in statuses[8:])
        == "pass pass pass pass pass warn warn error"
    )
    assert [result.passed for result in check_gold_freshness(lake, at(200))].count(
        False
    ) == 1


def brute_force_rule(rule, tables):
    """Evaluate a stored rule in plain Python and return its observed value, status and failing rows."""
    rows = tables.get(rule["table_name"])
    columns = rule["column_names"]
    check_kind = rule["check_kind"]
    low, high = rule["min_value"], rule["max_value"]
    invalid_result = None, "invalid", []
    if (
        rows is None
        or not columns
        or not set(columns) <= set(rows[0])
        or (check_kind != "unique" and len(columns) > 1)
    ):
        return invalid_result
    values = [row[columns[0]] for row in rows]
    sample = next(value for value in values if value is not None)

    if check_kind == "freshness" and isinstance(sample, datetime) and high is not None:
        last_ingested_at = max(row["_ingested_at"] for row in rows)
        lag_minutes = (
            math.floor(last_ingested_at.timestamp())
            - math.floor(max(values).timestamp())
        ) / 60
        return lag_minutes, "pass" if lag_minutes <= high else "fail", []
    if check_kind == "unique":
        key_counts = Counter(tuple(row[name] for name in columns) for row in rows)
        failing_rows = [
            row for row in rows if key_counts[tuple(row[name] for name in columns)] > 1
        ]
        observed = len(rows) - len(key_counts)
    elif check_kind == "not_null":
        failing_rows = [row for row, value in zip(rows, values) if value is None]
        observed = len(failing_rows)
    elif check_kind == "between" and isinstance(sample, int | float):
        low, high = -math.inf if low is None else low, (
            math.inf if high is None else high
        )
        failing_rows = [
            row
            for row, value in zip(rows, values)
            if value is not None and not low <= value <= high
        ]
        observed = len(failing_rows)
    else:
        return invalid_result
    return float(observed), "fail" if observed else "pass", failing_rows


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_stored_rules_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    tables = {
        name: collect_dicts(read(spark, data_dir, name)) for name in (SILVER, BRONZE)
    }
    lineage_cols = [
        "topic",
        "kafka_partition",
        "kafka_offset",
        "_ingested_at",
        "order_id",
        "status",
    ]
    expected_results, expected_failures = [], []
    for rule in collect_dicts(read(spark, data_dir, RULES)):
        observed, status, failing_rows = brute_force_rule(rule, tables)
        expected_results.append(
            (rule["rule_id"], rule["table_name"], rule["check_kind"], observed, status)
        )
        expected_failures += [
            (rule["rule_id"], rule["table_name"], *(row[name] for name in lineage_cols))
            for row in failing_rows
        ]

    assert {status for *_, status in expected_results} == {"pass", "fail", "invalid"}
    assert tuples(queries.quality_rule_suite(spark, data_dir)) == sort_tuples(
        expected_results
    )
    assert tuples(queries.quality_failing_rows(spark, data_dir)) == sort_tuples(
        expected_failures
    )
