"""Data quality checks and audits that run on the extracts in a data directory."""

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiffin.jobs.gold import build_gold
from tiffin.jobs.marts import build_daily_mart, rebuild_feature_mart
from tiffin.operators.frames import max_timestamp, create_small_df
from tiffin.operators.overlap import run_concurrently
from tiffin.quality import events, gate, rules
from tiffin.sources.extracts import (
    BRONZE,
    MESSAGES,
    RULES,
    SILVER,
    create_lake_with_silver,
    read,
)
from tiffin.sources.lake import Lake


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five gate checks as of Silver's latest ingestion time, with ``order_id`` alone as the unique key."""
    results = gate.check_silver(
        read(spark, data_dir, SILVER), at="_ingested_at", unique_key=["order_id"]
    )
    gate.log_check_results(results)
    fields = {
        "check_name": "string",
        "passed": "boolean",
        "observed": "double",
        "detail": "string",
    }
    return create_small_df(spark, map(astuple, results), fields)


def mart_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully build both marts and count the failures for each column test."""
    lake = create_lake_with_silver(spark, data_dir)
    build_gold(lake)
    run_concurrently(
        spark, partial(rebuild_feature_mart, lake), partial(build_daily_mart, lake)
    )
    rows = [
        (mart, result.name, int(result.observed), result.passed)
        for mart, results in gate.check_marts(lake).items()
        for result in results
    ]
    fields = {
        "model_name": "string",
        "test_name": "string",
        "failures": "bigint",
        "passed": "boolean",
    }
    return create_small_df(spark, rows, fields)


def gold_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold and grade its freshness at Silver's latest ingestion time and one, three and six hours later."""
    lake = create_lake_with_silver(spark, data_dir)
    build_gold(lake)
    last_ingested_at = max_timestamp(lake.silver.read(), "_ingested_at")
    return gate.grade_gold_freshness(
        lake, last_ingested_at, delays_minutes=(0, 60, 180, 360)
    )


def quality_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored quality rules against Bronze and Silver."""
    return rules.rule_verdicts(
        read(spark, data_dir, RULES), _read_tables_to_validate(spark, data_dir)
    )


def quality_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that violate each rule to a table, to help diagnose a blocked refresh."""
    table = Lake.scratch(spark).table("quality/failing_rows")
    table.overwrite(
        rules.failing_rows(
            read(spark, data_dir, RULES), _read_tables_to_validate(spark, data_dir)
        )
    )
    return table.read()


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose events violate the order lifecycle."""
    return events.broken_lifecycles(read(spark, data_dir, SILVER))


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether stale data would have blocked each historical half-hourly run."""
    return events.past_freshness(read(spark, data_dir, SILVER))


def gold_hour_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per day, the late data still pending for hourly restaurant windows 0 to 4 days after they end."""
    return events.hour_settling(read(spark, data_dir, SILVER))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly restaurant volume against the same hour over the prior week, including hours with no orders."""
    return events.volume_anomalies(read(spark, data_dir, SILVER))


def driver_position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find driver positions that imply an impossible speed from the previous position."""
    return events.position_jumps(read(spark, data_dir, SILVER))


def spelling_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses and IDs in Silver that differ from a more frequent value only by case or surrounding whitespace."""
    return events.spelling_variants(read(spark, data_dir, SILVER))


def _read_tables_to_validate(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return {name: read(spark, data_dir, name) for name in (SILVER, BRONZE)}
