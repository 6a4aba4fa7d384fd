"""Tests for the CLI against a lake built from a few synthetic messages."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from tests.builders import (
    add_parquet_file,
    at,
    make_bronze_df,
    make_silver_row,
    make_bronze_row,
    message,
    make_silver_df,
)
from tests.support import assert_same_rows, tuples
from tiffin import catalog, cli
from tiffin.jobs import exchange
from tiffin.models.delivery_time import REMAINING_TIME_MODEL, train_remaining_time
from tiffin.schemas import BRONZE_FIELDS, MESSAGE_FIELDS
from tiffin.sources.extracts import SILVER, read
from tiffin.sources.lake import Lake
from tiffin.sources.scratch import shared_folder


@pytest.fixture
def run(spark, lake):
    return lambda *args: cli.execute(
        spark, cli.build_parser().parse_args([*map(str, args), "--lake", lake.root])
    )


def write_single_order_log(base_dir, created):
    """Write a message log for one delivered order whose second message has a null customer_id."""
    accepted = created + timedelta(minutes=5)
    delivered = created + timedelta(minutes=30)
    rows = [
        make_bronze_row("o1", "CREATED", created),
        make_bronze_row("o1", "ACCEPTED", accepted, customer_id=None),
        make_bronze_row("o1", "DELIVERED", delivered),
    ]
    return add_parquet_file(base_dir / "log", map(message, rows), MESSAGE_FIELDS)


def test_pipeline_commands_end_to_end(spark, lake, run, tmp_path, capsys):
    source = write_single_order_log(tmp_path, created=at())
    assert run("bronze", "--source", source, "--topic", "orders", "--drain") == 0
    assert run("silver", "--drain", "--batch-mb", 10) == 0
    assert run("gate", "--at", "2026-03-02T13:00", "--unique", "order_id") == 1
    assert run("refresh", "--at", "2026-03-02T13:31") == 1
    assert capsys.readouterr().err.splitlines()[-2:] == [
        "quality_gate failed: unique:order_id",
        "quality_gate failed: freshness:event_ts",
    ]
    assert not lake.hourly_metrics.exists()

    assert run("catch-up", "--source", source, "--at", "2026-03-02T14:30+01:00") == 0
    assert run("freshness", "--at", "2026-03-02T14:30") == 0
    assert run("freshness", "--at", "2026-03-02T14:31") == 1
    assert run("recover", "--apply") == 0
    assert run("gold", "--changed-hours") == 0
    assert run("marts", "--every-event") == 0
    assert run("check-marts") == 1
    assert run("marts", "--full-refresh") == run("check-marts") == 0
    assert tuples(lake.daily_mart.read(), "total_orders") == [(3,)]

    assert run("compact", "--before", "9999-01-01") == 0
    assert run("rebuild", "--at", "2026-03-02T13:00") == 0
    statement = "SELECT (SELECT count(*) FROM bronze_orders), sum(order_count) FROM stg_restaurant_ops_metrics"
    assert run("sql", statement, "--output", tmp_path / "counts") == 0
    assert tuples(spark.read.parquet(str(tmp_path / "counts"))) == [(3, 2)]

    capsys.readouterr()
    assert run("unused") == 0
    assert (
        f"file://{lake.silver.path}/commits/000000000/000000000001.json"
        in capsys.readouterr().out.splitlines()
    )


def test_import_merge_and_export_support_orc(spark, lake, run, tmp_path):
    column_mapping = {"kafka_partition": "partition", "kafka_offset": "offset"}
    make_silver_df(spark, make_silver_row("o1")).withColumnsRenamed(
        column_mapping
    ).write.orc(str(tmp_path / "old"))
    make_bronze_df(
        spark, make_bronze_row("o2"), make_bronze_row(None)
    ).withColumnsRenamed(column_mapping).write.orc(str(tmp_path / "backlog"))

    assert run("import-silver", tmp_path / "old", "--format", "orc") == 0
    with pytest.raises(FileExistsError):
        run("import-silver", tmp_path / "old", "--format", "orc")
    for _ in range(2):
        assert run("merge", tmp_path / "backlog", "--format", "orc") == 0
    assert lake.quarantine.read().count() == 1
    assert (
        run("gold")
        == run("export", "eta_model_features", tmp_path / "out", "--format", "orc")
        == 0
    )
    exported_df = spark.read.orc(str(tmp_path / "out"))
    assert tuples(exported_df, "order_id") == [("o1",), ("o2",)]
    assert_same_rows(exported_df, exchange.get_views(lake)["eta_model_features"])


def test_merge_processes_only_new_files(spark, lake, run, tmp_path):
    for batch in (
        [make_bronze_row("o1"), make_bronze_row(None)],
        [make_bronze_row("o2"), make_bronze_row(None)],
        [],
    ):
        assert (
            run("merge", add_parquet_file(tmp_path / "backlog", batch, BRONZE_FIELDS))
            == 0
        )
    assert tuples(lake.silver.read(), "order_id") == [("o1",), ("o2",)]
    assert lake.quarantine.read().count() == 2


def test_live_views_apply_corrected_events_exactly_once(
    spark, lake, run, small_data, tmp_path
):
    reference_lake = Lake(spark, str(tmp_path / "clean"))
    train_remaining_time(
        read(spark, small_data, SILVER),
        at(days=14),
        lake.model_root(REMAINING_TIME_MODEL),
    )
    shutil.copytree(
        lake.model_root(REMAINING_TIME_MODEL),
        reference_lake.model_root(REMAINING_TIME_MODEL),
    )
    initial_rows = [
        make_bronze_row("o1", eta_minutes=70),
        make_bronze_row("o1", "ACCEPTED", at(5)),
        make_bronze_row("o1", "PICKED_UP", at(40)),
    ]
    initial_rows += [
        make_bronze_row("o1", "DELIVERED", at(80)),
        make_bronze_row("slow", when=at(70)),
    ]
    corrections = [
        make_bronze_row("o1", eta_minutes=55, restaurant_id="r2", _ingested_at=at(90)),
        make_bronze_row("o1", "PICKED_UP", at(40), driver_id="d2", _ingested_at=at(90)),
        make_bronze_row("o1", "DELIVERED", at(80), _ingested_at=at(90)),
        make_bronze_row("slow", when=at(70), eta_minutes=55, _ingested_at=at(90)),
    ]
    for batch in (
        initial_rows,
        corrections,
        [make_bronze_row("next day", when=at(days=1))],
    ):
        assert (
            run("merge", add_parquet_file(tmp_path / "backlog", batch, BRONZE_FIELDS))
            == 0
        )
        for view in catalog.SILVER_VIEWS:
            assert run("live", view.name, "--drain") == 0

    reference_lake.silver.upsert(lake.silver.read())
    for view in catalog.SILVER_VIEWS:
        view(reference_lake).drain(reference_lake.silver.change_stream())
        assert_same_rows(view(lake).read(), view(reference_lake).read())
    live_views = {view.name: view(lake).read() for view in catalog.SILVER_VIEWS}
    assert tuples(live_views["delivery_times"], "restaurant_id", "eta_minutes") == [
        ("r2", 55)
    ]
    assert tuples(live_views["overdue_orders"], "order_id", "due_ts") == [
        ("slow", at(70 + 55 + 15))
    ]
    assert tuples(live_views["driver_sessions"], "driver_id", "event_count") == [
        ("d1", 1),
        ("d1", 1),
        ("d2", 1),
    ]


def test_in_place_silver_import_requires_matching_schema(spark, lake, run, tmp_path):
    silver_df = make_silver_df(
        spark, make_silver_row("o1"), make_silver_row("o2", when=at(days=1))
    )
    silver_df.withColumnRenamed("kafka_offset", "offset").write.parquet(
        str(tmp_path / "unfit")
    )
    silver_df.write.parquet(str(tmp_path / "old"))
    make_bronze_df(spark, make_bronze_row("o1", eta_minutes=31)).write.parquet(
        str(tmp_path / "backlog")
    )

    with pytest.raises(ValueError, match="lacks these columns: kafka_offset bigint"):
        run("import-silver", tmp_path / "unfit", "--in-place")
    assert run("import-silver", tmp_path / "old", "--in-place") == 0
    assert (
        run("preview-merge", tmp_path / "backlog", "--output", tmp_path / "changes")
        == 0
    )
    assert tuples(spark.read.parquet(str(tmp_path / "changes")), "changed_columns") == [
        ("eta_minutes",)
    ]
    assert_same_rows(lake.silver.read(), silver_df)

    assert run("merge", tmp_path / "backlog") == run("fold", "silver_orders") == 0
    assert all(lake.root in path for path in lake.silver.read().inputFiles())
    assert tuples(lake.silver.read(), "order_id", "eta_minutes") == [
        ("o1", 31),
        ("o2", 30),
    ]


def test_time_travel_drift_report_and_train_commands(spark, run, tmp_path):
    def run_and_read_output(*args):
        assert run(*args, "--output", tmp_path / args[0]) == 0
        return spark.read.parquet(str(tmp_path / args[0]))

    assert (
        run(
            "catch-up",
            "--source",
            write_single_order_log(tmp_path, created=at()),
            "--at",
            "2026-03-02T13:00",
        )
        == 0
    )
    assert tuples(
        run_and_read_output("silver-at", "2000-01-01", "2999-01-01"), "status"
    ) == [("CREATED",), ("DELIVERED",)]
    assert (
        run_and_read_output("drift", "--baseline-end", "2026-03-02T12:10").count() == 4
    )
    assert run_and_read_output("report", "eta_feature_correlations").count() == 15
    assert set(
        tuples(
            run_and_read_output("train", "quote_baseline", "--cutoff", "2026-03-03"),
            "training_rows",
        )
    ) == {(2,)}


def test_commands_clean_up_scratch_files(spark, run, tmp_path):
    def list_scratch_files():
        return {
            path for path in Path(shared_folder(spark)).rglob("*") if path.is_file()
        }

    files_before = list_scratch_files()
    assert (
        run(
            "catch-up",
            "--source",
            write_single_order_log(tmp_path, created=at()),
            "--at",
            "2026-03-02T13:00",
        )
        == 0
    )
    assert (
        run("recover", "--apply")
        == run("refresh", "--changes-only", "--at", "2026-03-02T13:00")
        == 0
    )
    assert list_scratch_files() == files_before


def test_streams_use_default_trigger_interval_unless_draining():
    parse = cli.build_parser().parse_args
    assert parse(["bronze", "--lake", "x", "--source", "y"]).every == "10 seconds"
    assert parse(["silver", "--lake", "x"]).every == "30 seconds"
    assert parse(["silver", "--lake", "x", "--drain"]).every is None
