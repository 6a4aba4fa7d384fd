"""Tests for the skew-handling operators, checked against brute-force results."""

from collections import defaultdict
from itertools import accumulate
from random import Random
from threading import Barrier

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.builders import make_df
from tests.support import changed_settings, sort_tuples, tuples
from tiffin.operators import joins, key_filter
from tiffin.operators.components import with_components
from tiffin.operators.joins import lookup_join, semi_join, anti_join
from tiffin.operators.latest import get_top_n_per_key, get_latest_per_key
from tiffin.operators.ordered import (
    with_as_of_aggregates,
    median_of_ranked,
    percentile_of_ranked,
    with_rank,
    with_running_aggregates,
    with_rolling_aggregates,
)
from tiffin.operators.overlap import run_concurrently
from tiffin.sources.scratch import ScratchFolder, scratch_scope

pytestmark = pytest.mark.usefixtures("as_if_large")

FIELDS = {"key": "string", "time": "int", "id": "int", "value": "int"}


def make_skewed_rows(count, seed=0):
    """Generate rows where about half share one hot key. Times may tie, and keys and values may be null."""
    rng = Random(seed)
    keys = ["hot"] * 6 + [None, None, "", "a", "b", "z"]
    return [
        {
            "key": rng.choice(keys),
            "time": rng.randrange(40),
            "id": n,
            "value": rng.choice([None, -3, 0, 1, 8]),
        }
        for n in range(count)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["time"], row["id"])):
        groups[row["key"]].append(row)
    return groups


def non_null_values(rows):
    return [row["value"] for row in rows if row["value"] is not None]


@pytest.mark.parametrize("count", [0, 1, 300])
def test_running_aggregates(spark, count):
    rows = make_skewed_rows(count)
    value_col = col("value")
    actual_df = with_running_aggregates(
        make_df(spark, rows, FIELDS),
        ["key"],
        ["time", "id"],
        sums={"s": value_col},
        maxima={"m": value_col},
        totals={"t": value_col},
    )
    expected = [
        (
            row["id"],
            sum(non_null_values(group[:end])),
            max(non_null_values(group[:end]), default=None),
            sum(non_null_values(group)),
        )
        for group in group_by_key(rows).values()
        for end, row in enumerate(group, start=1)
    ]
    assert tuples(actual_df, "id", "s", "m", "t") == sort_tuples(expected)


@pytest.mark.parametrize(
    ("depth", "include_current"), [(1, False), (5, True), (49, False), (49, True)]
)
def test_rolling_window_frames_span_multiple_blocks(spark, depth, include_current):
    rows = make_skewed_rows(200)
    input_df = make_df(spark, rows, FIELDS)
    aggregates = {"n": F.count("*"), "s": F.sum("value")}
    actual_df = with_rolling_aggregates(
        input_df,
        ["key"],
        ["time", "id"],
        aggregates,
        depth,
        include_current=include_current,
    )
    expected = []
    for group in group_by_key(rows).values():
        for index, row in enumerate(group):
            frame = group[: index + include_current][-depth:]
            expected.append(
                (
                    row["id"],
                    len(frame),
                    sum(non_null_values(frame)) if non_null_values(frame) else None,
                )
            )
    assert tuples(actual_df, "id", "n", "s") == sort_tuples(expected)


def test_as_of_aggregates_include_only_strictly_earlier_rows(spark):
    events = make_skewed_rows(150, seed=1)
    history = make_skewed_rows(150, seed=2)
    events_df = make_df(spark, events, FIELDS).drop("value")
    actual_df = with_as_of_aggregates(
        events_df,
        make_df(spark, history, FIELDS),
        ["key"],
        "time",
        "id",
        sums={"s": col("value")},
    )
    expected = [
        (
            event["id"],
            sum(
                non_null_values(
                    row
                    for row in history
                    if row["key"] == event["key"] and row["time"] < event["time"]
                )
            ),
        )
        for event in events
    ]
    assert tuples(actual_df, "id", "s") == expected


def test_exact_percentiles_by_rank(spark):
    rows = make_skewed_rows(301)
    actual_df = (
        with_rank(make_df(spark, rows, FIELDS), ["key"], ["time", "id"])
        .groupBy("key")
        .agg(percentile_of_ranked("time", 90), median_of_ranked("time"))
    )
    expected = []
    for key, group in group_by_key(rows).items():
        times = [row["time"] for row in group]
        n = len(group)
        expected.append(
            (key, times[-(-n * 9 // 10) - 1], (times[(n - 1) // 2] + times[n // 2]) / 2)
        )
    assert tuples(actual_df) == sort_tuples(expected)


def test_hot_key_is_split_across_partitions(spark):
    input_df = spark.range(8000).select(lit("only").alias("key"), "id")
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        numbered_df = with_running_aggregates(
            input_df, ["key"], ["id"], sums={"place": lit(1)}
        )
        stats_df = numbered_df.groupBy(spark_partition_id()).agg(
            F.count("*"), expr("bool_and(place = id + 1)")
        )
        _, partition_sizes, numbering_correct = zip(*stats_df.collect())
    assert all(numbering_correct)
    assert max(partition_sizes) < 8000 / 5


@pytest.mark.parametrize(("masks", "most_others"), [(2**20, 5), (16, 500), (1, 1000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, masks, most_others
):
    monkeypatch.setattr(key_filter, "_MASKS", masks)
    keys_df = spark.range(1100).selectExpr(
        "nullif(id, 0) AS key", "nullif(id % 2, 0) AS part"
    )
    target_keys_df = keys_df.filter("key IS NULL OR key < 100")

    int_keys_df = target_keys_df.withColumn("key", col("key").cast("int"))
    actual = tuples(
        key_filter.bloom_filter_by_keys(keys_df, int_keys_df, keys_df.columns)
    )
    assert (
        set(tuples(target_keys_df)) <= set(actual)
        and len(actual) == len(set(actual)) <= 100 + most_others
    )

    input_df = keys_df.union(target_keys_df)
    unique_rows, maybe_duplicates = map(
        tuples, key_filter.split_unique_and_maybe_duplicate(input_df, keys_df.columns)
    )
    assert sort_tuples(unique_rows + maybe_duplicates) == tuples(input_df)
    assert (
        set(unique_rows).isdisjoint(tuples(target_keys_df))
        and len(maybe_duplicates) <= 200 + most_others
    )


def test_latest_and_top_n_per_key(spark):
    rows = make_skewed_rows(200)
    groups = group_by_key(rows).values()
    input_df = make_df(spark, rows + rows[:50], FIELDS)
    expected_latest = [tuple(group[-1].values()) for group in groups]
    assert tuples(get_latest_per_key(input_df, ["key"], ["time", "id"])) == sort_tuples(
        expected_latest
    )
    expected_top_n = [(row["id"],) for group in groups for row in group[-3:]]
    assert tuples(
        get_top_n_per_key(input_df.distinct(), ["key"], ["time", "id"], 3), "id"
    ) == sort_tuples(expected_top_n)


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_null_keys_match_in_semi_and_anti_joins_but_not_lookup_join(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = make_skewed_rows(100)
    facts_df = make_df(spark, rows, FIELDS)
    lookup_df = make_df(
        spark,
        [{"key": "hot", "n": 1}, {"key": None, "n": 2}],
        {"key": "string", "n": "int"},
    )
    matched_ids = [(row["id"],) for row in rows if row["key"] in ("hot", None)]
    assert tuples(semi_join(facts_df, lookup_df, ["key"]), "id") == matched_ids
    assert anti_join(facts_df, lookup_df, ["key"]).count() == len(rows) - len(
        matched_ids
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], spread_by=["id"])
    assert tuples(joined_df, "id", "n") == [
        (row["id"], 1 if row["key"] == "hot" else None) for row in rows
    ]


@pytest.mark.parametrize("links_per_batch", [7, 1_000_000])
def test_connected_components_of_chains_stars_and_isolated_nodes(
    spark, links_per_batch
):
    sizes = [120, 60, 2, 1, 1]
    starts = [0, *accumulate(sizes)]
    chain = [(n, n + 1) for n in range(119)]
    star = [(120, n) for n in range(121, 180)]
    edges = [*chain, *star, (181, 180), (180, 181), (182, 182), (183, None)]
    Random(0).shuffle(edges)
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], {"a": "bigint", "b": "bigint"}
    )

    labeled_df = with_components(
        spark.range(starts[-1]).toDF("node"), edges_df, links_per_batch
    )
    actual_df = labeled_df.groupBy("component").agg(
        F.min("node").alias("first"), F.max("node").alias("last"), F.count("*")
    )
    assert tuples(actual_df.drop("component")) == [
        (start, start + size - 1, size) for start, size in zip(starts, sizes)
    ]


def test_run_concurrently_waits_for_all_steps_before_raising_and_shares_scratch_scope(
    spark,
):
    barrier = Barrier(2, timeout=60)
    scratch_folders = []

    def raise_error():
        barrier.wait()
        raise InterruptedError

    def write_to_scratch():
        barrier.wait()
        scratch_folders.append(ScratchFolder(spark, "beside"))
        spark.range(3).write.parquet(scratch_folders[0].path)

    with scratch_scope():
        with pytest.raises(InterruptedError):
            run_concurrently(spark, raise_error, write_to_scratch)
        assert scratch_folders[0].exists("_SUCCESS")
    assert not scratch_folders[0].exists()
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
