"""Tests for physical plan properties that checking results on small datasets would not reveal."""

import re
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.builders import at, make_bronze_df, make_silver_row, make_silver_df
from tests.support import (
    assert_same_rows,
    changed_settings,
    count_rows_read,
    count_rows_written,
    get_shuffle_write_bytes,
)
from tiffin.domain import EVENT_ORDER
from tiffin.features.point_in_time import facts_at_event
from tiffin.features.supply import drivers_near_orders, assign_grid_cells
from tiffin.jobs.gold import build_gold
from tiffin.jobs.marts import read_staging_views
from tiffin.operators import joins
from tiffin.operators.frames import union_by_name
from tiffin.operators.key_filter import split_unique_and_maybe_duplicate
from tiffin.plans.gold import eta_features, hourly_metrics
from tiffin.plans.marts import build_feature_facts
from tiffin.plans.repairs import with_repair_values
from tiffin.plans.silver import to_quarantine, to_silver, get_valid_events
from tiffin.quality.expectations import Unique
from tiffin.sources.extracts import BRONZE, SILVER, read


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df):
        capsys.readouterr()
        with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plain_session(spark, as_if_large):
    """Return a session without the library's settings and with AQE disabled so it cannot compensate for skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def assert_balanced(df):
    # Reference every column so the optimizer cannot eliminate a join.
    partitions = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), *map(F.max, df.columns))
        .collect()
    )
    assert max(partition.rows for partition in partitions) <= 0.4 * sum(
        partition.rows for partition in partitions
    )


def test_deduplication_uses_partial_aggregation_and_single_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(to_silver(read(spark, small_data, BRONZE)))
    assert plan.count("Exchange") == 1
    assert "partial_max_by" in plan
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    ("keys", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_within_size_threshold(
    spark, monkeypatch, plan_of, keys, join
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    lookup_df = spark.range(keys).selectExpr("id AS key", "id AS value")
    facts_df = spark.range(5000).selectExpr("id", "id % 7 AS key")
    assert join in plan_of(
        joins.lookup_join(facts_df, lookup_df, ["key"], spread_by=["id"])
    )


@pytest.mark.usefixtures("as_if_large")
def test_upsert_preserves_unaffected_files_and_silver_read_is_plain_scan(
    spark, lake, plan_of
):
    lake.silver.upsert(make_silver_df(spark, make_silver_row("old")))
    original_files = set(lake.silver.last_commit().files)
    for eta in (30, 55):
        lake.silver.upsert(
            make_silver_df(spark, make_silver_row("corrected", eta_minutes=eta))
        )
    assert original_files < set(lake.silver.last_commit().files)
    plan = plan_of(lake.silver.read())
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Join|Window", plan)


def test_upsert_without_broadcast_does_not_shuffle_unchanged_or_inserted_rows(
    spark, lake
):
    # Use synthetic random payloads so that shuffle compression cannot hide their size.
    rows = [
        make_silver_row(f"o{n}", raw_value=Random(n).randbytes(2000).hex())
        for n in range(1500)
    ]
    existing, inserts = rows[:1000], rows[1000:]
    updates, stale_updates = (
        [row | {"event_ts": at(offset)} for row in existing[offset + 1 :: 63]]
        for offset in (1, -1)
    )
    lake.silver.overwrite(make_silver_df(spark, *existing).coalesce(2))
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        bytes_before = get_shuffle_write_bytes(spark)
        lake.silver.upsert(
            make_silver_df(spark, *updates, *stale_updates, *inserts),
            only_newer_by=EVENT_ORDER,
        )
        assert (
            0
            < get_shuffle_write_bytes(spark) - bytes_before
            < sum(len(row["raw_value"]) for row in rows) / 10
        )
    expected = {row["order_id"]: row for row in [*rows, *updates]}
    assert_same_rows(lake.silver.read(), make_silver_df(spark, *expected.values()))


@pytest.mark.parametrize("order", [None, EVENT_ORDER])
def test_upsert_scans_unaffected_files_once(spark, lake, order):
    unaffected_rows = [make_silver_row(f"o{n}") for n in range(2000)]
    lake.silver.overwrite(make_silver_df(spark, *unaffected_rows))
    lake.silver.append(make_silver_df(spark, make_silver_row("corrected")))
    correction = make_silver_row("corrected", when=at(1))
    rows_read = count_rows_read(
        spark,
        lambda: lake.silver.upsert(
            make_silver_df(spark, correction), only_newer_by=order
        ),
    )
    assert len(unaffected_rows) <= rows_read < 1.1 * len(unaffected_rows)
    assert_same_rows(
        lake.silver.read(), make_silver_df(spark, *unaffected_rows, correction)
    )


@pytest.mark.parametrize(
    ("held", "order"), [("other", None), ("o0", None), ("o0", EVENT_ORDER)]
)
def test_upsert_writes_rows_once_to_table_and_once_to_change_feed(
    spark, lake, held, order
):
    existing_row = make_silver_row(held)
    batch = [make_silver_row(f"o{n}", when=at(1)) for n in range(500)]
    lake.silver.overwrite(make_silver_df(spark, existing_row))
    rows_written = count_rows_written(
        spark,
        lambda: lake.silver.upsert(make_silver_df(spark, *batch), only_newer_by=order),
    )
    assert 2 * len(batch) <= rows_written < 2.1 * len(batch)
    expected = {row["order_id"]: row for row in [existing_row, *batch]}
    assert_same_rows(lake.silver.read(), make_silver_df(spark, *expected.values()))


def test_unique_and_duplicate_splits_do_not_recompute_key_counts(
    spark, small_data, plan_of
):
    plan = plan_of(
        union_by_name(
            *split_unique_and_maybe_duplicate(
                read(spark, small_data, BRONZE), ["order_id", "status"]
            )
        )
    )
    assert plan.count(f"{BRONZE}.parquet") == 2 and "Aggregate" not in plan


def test_upsert_of_stale_events_rewrites_no_files(spark, lake):
    lake.silver.upsert(make_silver_df(spark, make_silver_row(when=at(5))))
    original_files = set(lake.silver.last_commit().files)
    lake.silver.upsert(
        make_silver_df(spark, make_silver_row(when=at(4))), only_newer_by=EVENT_ORDER
    )
    assert (
        original_files <= set(lake.silver.last_commit().files)
        and lake.silver.read().count() == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_salting_scales_with_key_frequency_and_null_keys_bypass_join(spark, plan_of):
    facts_df = spark.range(12_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS key"
    )
    lookup_df = spark.range(-1, 12_000).selectExpr("id AS key", "2 * id AS value")
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], spread_by=["id"])
    assert joined_df.filter("value <=> 2 * key").count() == 12_000
    assert re.search(
        r"Union.*SortMergeJoin.*Filter [^\n]*\n[^\n]*Range",
        plan_of(joined_df),
        re.DOTALL,
    )
    # The hot key has half the non-null rows (4 of 8 partitions), so only its lookup row is replicated: 3 extra copies.
    assert (
        joins._SaltCounts(facts_df.dropna(), ["key"]).repeated(lookup_df).count()
        == lookup_df.count() + 3
    )


@pytest.mark.usefixtures("as_if_large")
def test_features_shuffle_events_at_most_twice_without_self_join(
    spark, small_data, plan_of
):
    silver_df = read(spark, small_data, SILVER)
    gold_plan = plan_of(eta_features(silver_df))
    assert gold_plan.count("SortMergeJoin") == 1
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(restaurant_id#\d+, _salt", gold_plan
            )
        )
        == 1
    )
    assert "SortMergeJoin" not in plan_of(facts_at_event(silver_df))


def test_driver_supply_shuffle_scales_linearly_with_event_density(spark):
    def count_shuffled_rows(num_events):
        events_df = spark.range(num_events).selectExpr(
            "string(id) AS order_id",
            "if(id % 4 = 0, 'CREATED', 'ACCEPTED') AS status",
            "string(id div 8) AS driver_id",
            "10 + rand(1) / 10 AS lat",
            "20 + rand(2) / 10 AS lng",
            "timestamp_seconds(int(rand(3) * 3600)) AS event_ts",
        )
        return sum(
            join_side.count()
            for join_side in assign_grid_cells(events_df, 2.0, timedelta(minutes=10))
        )

    # Allow slightly over 10x, since fewer grid cells have no orders at the higher density.
    assert count_shuffled_rows(100_000) <= 13 * count_shuffled_rows(10_000)


@pytest.mark.usefixtures("as_if_large")
def test_marts_join_by_hour_and_prune_raw_value_column(spark, small_data, plan_of):
    silver_df = read(spark, small_data, SILVER)
    plan = plan_of(
        build_feature_facts(eta_features(silver_df), hourly_metrics(silver_df))
    )
    assert re.search(r"SortMergeJoin \[restaurant_id#\d+, window_start#\d+\]", plan)
    assert not any(
        "raw_value" in read_schema
        for read_schema in re.findall(r"ReadSchema: (.*)", plan)
    )
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert all("_hot_key" in join for join in re.findall("BroadcastHashJoin.*", plan))


def test_time_filters_are_pushed_down_to_gold_scans(spark, small_data, lake, plan_of):
    build_gold(lake, read(spark, small_data, SILVER))
    features_df, metrics_df = read_staging_views(lake)
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(event_ts",
        plan_of(features_df.filter(col("event_ts") > at())),
    )
    assert re.search(
        r"PartitionFilters: \[.*window_date#\d+ >",
        plan_of(metrics_df.filter("window_date > '2026-03-20'")),
    )


@pytest.mark.parametrize("job", [eta_features, drivers_near_orders])
def test_hot_restaurant_driver_and_address_do_not_skew_partitions(plain_session, job):
    silver_df = plain_session.range(6000).selectExpr(
        "string(id div 2) AS order_id",
        "if(id % 2 = 0, 'CREATED', 'DELIVERED') AS status",
        "'hot' AS restaurant_id",
        "'busy' AS driver_id",
        "30 AS eta_minutes",
        "10D AS lat",
        "20D AS lng",
        "timestamp_millis(id) AS event_ts",
    )
    assert_balanced(job(silver_df))


@pytest.mark.parametrize(
    "job",
    [
        Unique(("order_id",)).violating_rows,
        lambda bronze_df: with_repair_values(
            to_quarantine(bronze_df), get_valid_events(bronze_df)
        ),
    ],
    ids=["failing rows", "repairs"],
)
def test_placeholder_order_id_does_not_skew_join(plain_session, job):
    bronze_df = plain_session.range(40_000).selectExpr(
        "if(id % 3 > 0, 'pending', string(id)) AS order_id",
        "if(id % 2 = 0, string(id), NULL) AS customer_id",
        "double(id) AS order_value_usd",
        "'2026-03-02' AS event_ts",
    )
    assert_balanced(job(union_by_name(bronze_df, make_bronze_df(plain_session))))
