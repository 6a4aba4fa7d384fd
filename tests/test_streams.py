"""Tests for streaming under restarts, small micro-batches and mid-batch failures."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    add_parquet_file,
    at,
    make_bronze_df,
    make_silver_row,
    make_bronze_row,
    message,
    make_silver_df,
)
from tests.support import (
    assert_same_rows,
    changed_settings,
    get_last_physical_plan,
    collect_dicts,
    run_sql,
    tuples,
)
from tiffin.features.serving import publish_lookups
from tiffin.jobs.upkeep import list_unreferenced_files
from tiffin.models.delivery_time import REMAINING_TIME_MODEL, train_remaining_time
from tiffin.schemas import BRONZE_FIELDS, MESSAGE_FIELDS, SILVER_FIELDS
from tiffin.sources import streams
from tiffin.sources.extracts import BRONZE, MESSAGES, SILVER, read
from tiffin.sources.lake import Lake
from tiffin.sources.landing import count_files_per_day
from tiffin.sources.replay import Replay, Spans
from tiffin.sources.table import Table
from tiffin.streaming import queries, sql
from tiffin.streaming.messages import DistinctMessages, HotKeys
from tiffin.streaming.metrics import (
    HourlyMetrics,
    RejectMonitor,
    SlidingCancelRate,
    TooLateEvents,
)
from tiffin.streaming.orders import DeliveryTimes, OrderState, OverdueOrders
from tiffin.streaming.runner import start
from tiffin.streaming.scoring import EnrichedEvents, RemainingTimes
from tiffin.streaming.sessions import DriverSessions


def remove_last_commit(checkpoint: Path) -> None:
    """Delete the checkpoint's latest commit to simulate a crash just before the last batch was committed."""
    last = max(
        (path for path in (checkpoint / "commits").iterdir() if path.name.isdigit()),
        key=lambda p: int(p.name),
    )
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    last.unlink()


def test_compaction_preserves_rows_and_uses_target_file_size(
    spark, lake, tmp_path, monkeypatch
):
    rows = [make_bronze_row(f"o{n}", when=at(days=n % 3)) for n in range(60)]
    source = add_parquet_file(tmp_path / "bronze", rows + rows[:9], BRONZE_FIELDS)
    repartitioned = streams.read_parquet_stream(
        spark, source, BRONZE_FIELDS
    ).repartition(6)
    start(
        lake.bronze.appender(repartitioned), lake.checkpoints, every=None
    ).awaitTermination()
    expected = make_bronze_df(spark, *rows, *rows[:9])
    day_bytes = sum(
        path.stat().st_size for path in Path(lake.bronze.path).glob("*03-02/*.parquet")
    )

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Table, "_commit", stop)
        lake.bronze.compact(before=date.max)
    assert_same_rows(lake.bronze.read(), expected)

    assert lake.bronze.compact(
        before=date(2026, 3, 3), file_bytes=day_bytes * 2 // 3
    ) == [date(2026, 3, 2)]
    assert lake.bronze.compact(before=date(2026, 3, 4)) == [date(2026, 3, 3)]
    assert_same_rows(lake.bronze.read(), expected)
    first, second, untouched = (
        files for _, files in tuples(count_files_per_day(lake.bronze.read_dated()))
    )
    assert (first, second) == (2, 1) and untouched > 2
    assert {
        Path(file).parent.name[-5:]
        for file in list_unreferenced_files(lake)
        if "orders/" in file
    } == {"03-02", "03-03"}


def test_late_row_in_compacted_partition_is_readable_and_survives_cleanup(
    spark, lake, tmp_path
):
    def ingest(*rows):
        source = streams.read_parquet_stream(
            spark,
            add_parquet_file(tmp_path / "bronze", rows, BRONZE_FIELDS),
            BRONZE_FIELDS,
        )
        start(
            lake.bronze.appender(source), lake.checkpoints, every=None
        ).awaitTermination()

    ingest(make_bronze_row("o1"), make_bronze_row("o2"))
    assert lake.bronze.compact(before=date.max) == [date(2026, 3, 2)]
    ingest(make_bronze_row("late"))
    for compacted_dates in ([date(2026, 3, 2)], []):
        for file in list_unreferenced_files(lake):
            Path(file.removeprefix("file://")).unlink(missing_ok=True)
        assert tuples(lake.bronze.read(), "order_id") == [("late",), ("o1",), ("o2",)]
        assert lake.bronze.compact(before=date.max) == compacted_dates


def stop(*_, **__):
    raise InterruptedError


def test_spans_cover_every_row_once_and_keep_equal_timestamps_together(spark):
    silver = make_silver_df(
        spark,
        *(
            make_silver_row(f"o{n}", when=at(minute))
            for n, minute in enumerate([0, 0, 1, 45, 45, 90])
        ),
    )
    batches = Spans.over(silver, "_ingested_at", at_least=4).split(silver)
    assert [batch.count() for batch in batches] == [3, 2, 0, 1]


@pytest.mark.parametrize(
    ("view_type", "table", "statement"),
    [
        (HourlyMetrics, BRONZE, sql.STREAMED_HOURLY_METRICS),
        (RejectMonitor, BRONZE, sql.REJECTS_BY_SENDER),
        (OrderState, BRONZE, sql.ORDER_STATE),
        (SlidingCancelRate, SILVER, sql.SLIDING_CANCEL_RATE),
        (DeliveryTimes, SILVER, sql.PAIRED_DELIVERIES),
        (OverdueOrders, SILVER, sql.OVERDUE_ORDERS),
        (DriverSessions, SILVER, sql.DRIVER_SESSIONS),
        (DistinctMessages, MESSAGES, sql.DEDUPLICATED_MESSAGES),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_view_matches_batch_sql_after_failures_and_restarts(
    spark, lake, awkward_data, tmp_path, monkeypatch, view_type, table, statement
):
    """Split the input where events are dense, fail one batch after its first write, and replay the last batch."""
    view = view_type(lake)
    time_column = "msg_ts" if table == MESSAGES else "_ingested_at"
    rows = sorted(
        collect_dicts(read(spark, awkward_data, table)),
        key=lambda row: row[time_column],
    )
    fields = {BRONZE: BRONZE_FIELDS, SILVER: SILVER_FIELDS, MESSAGES: MESSAGE_FIELDS}[
        table
    ]
    boundaries = [rows[len(rows) * decile // 10][time_column] for decile in (3, 6)]
    original_commit = Table._commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        stop()

    for batch_index in range(3):
        batch = [
            row
            for row in rows
            if sum(row[time_column] > boundary for boundary in boundaries)
            == batch_index
        ]
        stream = streams.read_parquet_stream(
            spark, add_parquet_file(tmp_path / "input", batch, fields), fields
        )
        if batch_index == 1 and view_type is not DeliveryTimes:
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patched.setattr(Table, "_commit", commit_then_fail)
                view.drain(stream)
        view.drain(stream)
    remove_last_commit(Path(lake.checkpoints, view.name))
    view.drain(stream)
    assert_same_rows(view.read(), run_sql(statement, awkward_data))


def test_future_timestamp_does_not_drop_on_time_events(spark, lake):
    future = make_silver_row("ahead", when=at(days=30), _ingested_at=at(0))
    on_time, late = (
        make_silver_row(name, when=at(0), _ingested_at=at(lag))
        for name, lag in (("timely", 120), ("late", 121))
    )
    view = SlidingCancelRate(lake)
    Replay(
        make_silver_df(
            spark, future, make_silver_row("middle", when=at(60)), on_time, late
        ),
        "_ingested_at",
        3,
    ).play(view.drain)
    assert view.read().agg(F.sum("order_count")).first()[0] == 3 * 4
    assert tuples(TooLateEvents(lake).read(), "order_id") == [("late",)]


def test_expired_state_is_evicted(spark, lake, tmp_path):
    delivery_view = DeliveryTimes(lake)
    dedup_view = DistinctMessages(lake)
    for day in (0, 5, 10):
        source = add_parquet_file(
            tmp_path / "silver",
            [make_silver_row(f"o{day}", when=at(days=day))],
            SILVER_FIELDS,
        )
        (query,) = delivery_view.start(
            streams.read_parquet_stream(spark, source, SILVER_FIELDS), every=None
        )
        query.awaitTermination()
        log = add_parquet_file(
            tmp_path / "log",
            [message(make_bronze_row(f"o{day}", when=at(days=day)))],
            MESSAGE_FIELDS,
        )
        dedup_view.drain(streams.read_message_stream(spark, log, None))
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert dedup_view.side_table("memory").read().count() == 1


@pytest.mark.parametrize("named", [True, False])
def test_state_partitions_default_to_core_count_unless_configured(
    spark, lake, tmp_path, named
):
    config_key = "spark.sql.shuffle.partitions"
    bronze = streams.read_parquet_stream(
        spark,
        add_parquet_file(tmp_path / "bronze", [make_bronze_row()], BRONZE_FIELDS),
        BRONZE_FIELDS,
    )
    with changed_settings(spark, {config_key: "3"}):
        if not named:
            spark.conf.unset(config_key)
        (query,) = OrderState(lake).start(bronze, every=None)
        assert spark.conf.get(config_key, None) == ("3" if named else None)
        query.awaitTermination()
    partitions = query.lastProgress.stateOperators[0].numShufflePartitions
    assert partitions == (3 if named else spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize(
    ("view_type", "table"),
    [(HotKeys, MESSAGES), (EnrichedEvents, BRONZE), (RemainingTimes, SILVER)],
)
def test_view_is_idempotent_on_batch_replay(
    spark, lake, awkward_data, tmp_path, view_type, table
):
    baseline_lake = Lake.scratch(spark)
    silver = read(spark, awkward_data, SILVER)
    input_df = read(spark, awkward_data, table)
    for target in (lake, baseline_lake):
        if view_type is EnrichedEvents:
            publish_lookups(target, silver)
        if view_type is RemainingTimes:
            train_remaining_time(
                silver, at(days=14), target.model_root(REMAINING_TIME_MODEL)
            )
    for batch in (collect_dicts(input_df)[::2], collect_dicts(input_df)[1::2]):
        stream = streams.read_parquet_stream(
            spark,
            add_parquet_file(tmp_path / "input", batch, dict(input_df.dtypes)),
            dict(input_df.dtypes),
        )
        view_type(lake).drain(stream)
        remove_last_commit(Path(lake.checkpoints, view_type.name))
        view_type(lake).drain(stream)
    view_type(baseline_lake).drain(stream)
    assert not view_type(lake).read().isEmpty()
    assert_same_rows(view_type(lake).read(), view_type(baseline_lake).read())


def test_hourly_metrics_read_only_affected_day_partitions(spark, lake, tmp_path):
    def process_batch(*rows):
        view.drain(
            streams.read_parquet_stream(
                spark,
                add_parquet_file(tmp_path / "bronze", rows, BRONZE_FIELDS),
                BRONZE_FIELDS,
            )
        )

    view = HourlyMetrics(lake)
    process_batch(
        make_bronze_row("old"),
        make_bronze_row("pending"),
        make_bronze_row("moved", when=at(days=1)),
    )
    process_batch(make_bronze_row("pending", when=at(days=2)))
    files = Path(lake.root).rglob(f"day={at().timestamp() // 86400:.0f}/*.parquet")
    first_day_files = {path: path.read_bytes() for path in files}
    for path in first_day_files:
        path.write_bytes(b"made unreadable for this test")
    process_batch(
        make_bronze_row("pending", when=at(days=3)),
        make_bronze_row("moved", when=at(days=3)),
    )
    for path, content in first_day_files.items():
        path.write_bytes(content)
    assert first_day_files and tuples(view.read(), "window_start", "order_count") == [
        (at(), 1),
        (at(days=3), 2),
    ]


def test_order_state_is_evicted_once_created_and_terminal_events_arrive(
    spark, lake, tmp_path
):
    view, unmatched_by_batch = OverdueOrders(lake), []
    for batch in (
        [
            make_silver_row("overtaken", "DELIVERED", at(0)),
            make_silver_row("slow", when=at(0)),
        ],
        [make_silver_row("overtaken", when=at(-30), _ingested_at=at(60))],
        [make_silver_row("slow", "DELIVERED", at(90))],
    ):
        view.drain(
            streams.read_parquet_stream(
                spark,
                add_parquet_file(tmp_path / "silver", batch, SILVER_FIELDS),
                SILVER_FIELDS,
            )
        )
        unmatched_by_batch.append(tuples(view.side_table("strays").read(), "order_id"))
    assert unmatched_by_batch == [[("overtaken",)], [("slow",)], []]
    assert tuples(view.read(), "order_id") == [("slow",)]


def test_replay_partitions_rows_by_span_without_sorting(spark):
    bronze = make_bronze_df(
        spark, *(make_bronze_row(f"o{n}", when=at(n % 3)) for n in range(9))
    ).coalesce(1)
    replay = Replay(bronze, "_ingested_at", 3)
    assert "WriteFiles" in get_last_physical_plan(
        spark
    ) and "Sort" not in get_last_physical_plan(spark)
    replay.release()
    assert tuples(spark.read.parquet(replay.source), "order_id") == [
        ("o0",),
        ("o3",),
        ("o6",),
    ]
