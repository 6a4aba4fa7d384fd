"""Tests that approximate queries match the exact results within their error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.builders import add_parquet_file, make_bronze_row, message
from tests.support import collect_dicts, run_sql
from tiffin.analytics import queries as analytics
from tiffin.analytics.customers import active_customers, daily_customer_sketches
from tiffin.analytics.sql import EXACT_ACTIVE_CUSTOMERS, STAGE_DURATIONS
from tiffin.schemas import MESSAGE_FIELDS
from tiffin.sources.extracts import MESSAGES, read
from tiffin.sources.streams import read_message_stream
from tiffin.streaming import queries as streaming
from tiffin.streaming.messages import HotKeys


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_by_key(approx_result, exact_result, *key_columns):
    """Return an (approximate, exact) row pair per key, asserting that both results have the same keys."""
    approx_by_key, exact_by_key = (
        {
            tuple(row[column] for column in key_columns): row
            for row in collect_dicts(result)
        }
        for result in (approx_result, exact_result)
    )
    assert approx_by_key.keys() == exact_by_key.keys()
    return [(approx_by_key[key], exact_by_key[key]) for key in approx_by_key]


def assert_percentile_close(estimate, sorted_values, percentile):
    """Assert that the estimate is within a 1% rank error of the exact percentile."""
    n = len(sorted_values)
    min_rank = math.floor((percentile - 1) * n / 100)
    max_rank = math.ceil((percentile + 1) * n / 100)
    assert (
        sorted_values[max(min_rank, 1) - 1] - 1e-9
        <= estimate
        <= sorted_values[min(max_rank, n) - 1] + 1e-9
    )


def assert_count_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_stage_durations(spark, data_dir):
    approx_df = analytics.approx_stage_durations(spark, data_dir)
    for approx, exact in pair_by_key(
        approx_df, run_sql(STAGE_DURATIONS, data_dir), "restaurant_id", "stage"
    ):
        assert approx["order_count"] == len(exact["ascending"])
        for percentile in (50, 90, 99):
            assert_percentile_close(
                approx[f"p{percentile}_minutes"], exact["ascending"], percentile
            )


def test_active_customers(spark, data_dir):
    approx_df = analytics.approx_active_customers(spark, data_dir)
    for approx, exact in pair_by_key(
        approx_df,
        run_sql(EXACT_ACTIVE_CUSTOMERS, data_dir),
        "restaurant_id",
        "order_date",
    ):
        assert approx["row_count"] == exact["row_count"]
        for column in ("day_customers", "week_customers"):
            assert approx[column] >= 1
            assert_count_close(approx[column], exact[column])


def test_customer_sketches_stay_small_and_merge_at_high_cardinality(spark):
    events_df = spark.range(400_000).selectExpr(
        "'hot' AS restaurant_id",
        "timestamp_seconds(id % 2 * 86400) AS event_ts",
        "string(id div 2 + id % 2 * 100000) AS customer_id",
    )
    sketches_df = daily_customer_sketches(events_df)
    assert sketches_df.agg(F.max(length("customers"))).first()[0] < 17_000
    _, second_day = active_customers(sketches_df).orderBy("order_date").collect()
    assert_count_close(second_day.day_customers, 200_000)
    assert_count_close(second_day.week_customers, 300_000)


def assert_hot_keys(hot_keys_df, keys):
    counts = Counter(key for key in keys if key is not None)
    total = counts.total()
    reported = {row["kafka_key"]: row for row in collect_dicts(hot_keys_df)}
    assert {
        key for key, count in counts.items() if count >= 0.01 * total
    } <= reported.keys()
    for key, row in reported.items():
        assert row["total_messages"] == total
        assert counts[key] >= 0.008 * total
        assert abs(row["approx_messages"] - counts[key]) <= 0.002 * total


def test_hot_message_keys(spark, data_dir):
    keys = [
        row["key"]
        for row in collect_dicts(
            read(spark, data_dir, MESSAGES).selectExpr("string(msg_key) AS key")
        )
    ]
    assert_hot_keys(streaming.approx_hot_message_keys(spark, data_dir), keys)


def test_hot_keys_are_detected_when_cardinality_exceeds_counter_limit(
    spark, lake, tmp_path
):
    view, keys = HotKeys(lake), []
    for batch in range(3):
        rare_keys = [f"rare {batch} {n // 2}" for n in range(3000)]
        batch_keys = [
            *rare_keys,
            *["steady"] * 33,
            *["near"] * 24,
            None,
            *["late"] * (100 if batch == 2 else 0),
        ]
        keys += batch_keys
        source = add_parquet_file(
            tmp_path / "log",
            [message(make_bronze_row(kafka_key=key)) for key in batch_keys],
            MESSAGE_FIELDS,
        )
        view.drain(read_message_stream(spark, source, None))
        assert view.table.read().count() <= HotKeys.counters
    assert_hot_keys(view.read(), keys)
    assert view.read().count() == 2
