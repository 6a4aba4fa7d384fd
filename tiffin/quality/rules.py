"""Data quality rules stored in a table, so they can change without a release.

A rule has a ``rule_id``, a ``table_name``, a ``check_kind`` (not_null, unique, between or
freshness), its ``column_names``, and the bounds ``min_value`` and ``max_value``.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, array_compact, explode, lit, when
from pyspark.sql.types import NumericType, TimestampType

from tiffin.operators.frames import create_small_df, union_by_name
from tiffin.quality.expectations import (
    Between,
    Expectation,
    Freshness,
    NotNull,
    RowExpectation,
    Unique,
    evaluate,
)

_VERDICT_FIELDS = {
    "rule_id": "bigint",
    "table_name": "string",
    "check_kind": "string",
    "observed": "double",
    "verdict": "string",
}

# Columns needed to trace a failing row back to its source.
_TRACE_FIELDS = {
    "topic": "string",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "_ingested_at": "timestamp",
    "order_id": "string",
    "status": "string",
}


@dataclass(frozen=True)
class Rule:
    """A stored quality rule. ``expectation`` is None if the rule is invalid for its target table."""

    rule_id: int
    table_name: str
    check_kind: str
    expectation: Expectation | None


def load_rules(rules: DataFrame, tables: Mapping[str, DataFrame]) -> list[Rule]:
    """Collect the rules to the driver. They configure the query plan and do not grow with data volume."""
    return [
        Rule(
            row.rule_id,
            row.table_name,
            row.check_kind,
            _build_expectation(row, tables.get(row.table_name)),
        )
        for row in rules.collect()
    ]


def _build_expectation(rule: Row, df: DataFrame | None) -> Expectation | None:
    columns = rule.column_names
    if df is None or not columns or any(name not in df.columns for name in columns):
        return None
    match rule.check_kind, [df.schema[name].dataType for name in columns]:
        case "unique", _:
            return Unique(tuple(sorted(set(columns))))
        case "not_null", [_]:
            return NotNull(columns[0])
        case "between", [NumericType()]:
            return Between(columns[0], rule.min_value, rule.max_value)
        case "freshness", [TimestampType()] if rule.max_value is not None:
            return Freshness(columns[0], rule.max_value, at="_ingested_at")
    return None


def rule_verdicts(rules: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate each rule and return its observed value and verdict (pass, fail or invalid).

    Freshness is measured against the table's latest ingestion time.
    """
    loaded_rules = load_rules(rules, tables)
    verdicts = {rule: (None, "invalid") for rule in loaded_rules}
    for name, df in tables.items():
        valid_rules = [
            rule
            for rule in loaded_rules
            if rule.table_name == name and rule.expectation
        ]
        for rule, result in zip(
            valid_rules, evaluate(df, [rule.expectation for rule in valid_rules])
        ):
            verdicts[rule] = (result.observed, "pass" if result.passed else "fail")
    rows = [
        (rule.rule_id, rule.table_name, rule.check_kind, *verdicts[rule])
        for rule in loaded_rules
    ]
    return create_small_df(rules.sparkSession, rows, _VERDICT_FIELDS)


def failing_rows(rules: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per (rule, violating row) pair. All row-level rules on a table share a single scan."""
    loaded_rules = load_rules(rules, tables)
    fields = {"rule_id": "bigint", "table_name": "string", **_TRACE_FIELDS}
    result_dfs = [create_small_df(rules.sparkSession, [], fields)]
    for name, df in tables.items():
        expectations = {
            rule.rule_id: rule.expectation
            for rule in loaded_rules
            if rule.table_name == name
        }
        failure_dfs = [
            expectation.violating_rows(df).withColumn("rule_id", lit(rule_id))
            for rule_id, expectation in expectations.items()
            if isinstance(expectation, Unique)
        ]
        violated_rule_ids = [
            when(expectation.violated(), rule_id)
            for rule_id, expectation in expectations.items()
            if isinstance(expectation, RowExpectation)
        ]
        if violated_rule_ids:
            failure_dfs.append(
                df.withColumn(
                    "rule_id", explode(array_compact(array(*violated_rule_ids)))
                )
            )
        result_dfs += [
            failure_df.withColumn("table_name", lit(name)).select(*fields)
            for failure_df in failure_dfs
        ]
    return union_by_name(*result_dfs)
