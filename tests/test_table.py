"""Tests for lake tables: upserts, replayed and failed writes, Silver's change feed and maintenance."""

from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from tests.builders import at, make_silver_row, make_df, make_silver_df
from tests.support import sort_tuples, tuples
from tiffin.jobs.upkeep import compact_small_files, list_unreferenced_files
from tiffin.schemas import SILVER_FIELDS
from tiffin.sources.files import Folder
from tiffin.sources.scratch import (
    ScratchFolder,
    scratch_scope,
    shared_folder,
    materialize,
)
from tiffin.sources.table import Batch


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(
        spark,
        [{"key": k, "value": v} for k, v in pairs],
        {"key": "string", "value": "int"},
    )


@pytest.fixture
def table(lake):
    return lake.table("keyed", keys=("key",))


def test_upsert_replaces_all_columns_and_matches_null_keys(table, rows):
    assert not table.exists()
    table.upsert(rows(("a", 1), ("b", 1), (None, 1)))
    table.upsert(rows(("a", None), (None, 2), ("A", 2)))
    assert tuples(table.read()) == [(None, 2), ("A", 2), ("a", None), ("b", 1)]


def test_append_skips_already_committed_batches(lake, rows):
    log = lake.table("log")
    for batch in (
        Batch("job", 0),
        Batch("job", 1),
        Batch("job", 1),
        Batch("job", 0),
        Batch("other", 0),
    ):
        log.append(rows((batch.writer, batch.number)), batch)
    assert tuples(log.read()) == [("job", 0), ("job", 1), ("other", 0)]


def test_reads_have_snapshot_isolation(table, rows):
    table.upsert(rows(("a", 1)))
    snapshot = table.read()
    first_commit = table.last_commit()
    table.upsert(rows(("a", 2)))
    table.overwrite(rows(("b", 3)))
    assert tuples(snapshot) == tuples(table.read(first_commit)) == [("a", 1)]
    assert tuples(table.read()) == [("b", 3)]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.upsert(rows(("a", 1)))
    failing_df = (
        rows(("a", 2), ("b", 0))
        .repartition(2)
        .withColumn("value", expr("int(2 div value)"))
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(failing_df, Batch("job", 0))
    assert tuples(table.read()) == [("a", 1)]
    table.upsert(rows(("a", 2)), Batch("job", 0))
    assert tuples(table.read()) == [("a", 2)]


def test_uncommitted_files_are_not_read(table, rows, monkeypatch):
    table.upsert(rows(("a", 1)))
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Folder, "publish", lambda *_: 1 / 0)
        table.upsert(rows(("a", 2), ("b", 2)))
    table.upsert(rows(("c", 3)))
    assert tuples(table.read()) == [("a", 1), ("c", 3)]


def test_conflicting_concurrent_commit_fails(table, rows, monkeypatch):
    table.upsert(rows(("a", 1)))
    stale_commit = table.last_commit()
    table.upsert(rows(("a", 2)))
    with monkeypatch.context() as patched, pytest.raises(FileExistsError):
        patched.setattr(table, "last_commit", lambda: stale_commit)
        table.upsert(rows(("a", 3)))
    assert tuples(table.read()) == [("a", 2)]


def test_schema_evolution_appends_columns_and_rejects_type_changes(table, rows):
    table.upsert(rows(("a", 1)))
    table.upsert(rows(("b", 2)).select(lit("x").alias("note"), "*"))
    assert table.read().columns == ["key", "value", "note"]
    assert tuples(table.read()) == [("a", 1, None), ("b", 2, "x")]
    with pytest.raises(ValueError, match="another type: value"):
        table.upsert(rows(("c", 3)).withColumn("value", lit("text")))


def test_upserts_and_deletes_match_reference_dict_across_compactions(table, rows):
    rng, expected = Random(0), {f"k{n}": n for n in range(3000)}
    table.upsert(rows(*expected.items()))
    for step in range(9):
        changes = {
            key: rng.choice([None, step])
            for key in rng.sample(["k0", "k1", "k2", "k3", "new", None], 3)
        }
        table.upsert(
            rows(*changes.items()).dropna(subset="value"),
            removing=rows(*changes.items()),
        )
        if step % 4 == 0:
            compact_small_files(table)
            assert len(table.last_commit().files) == 1
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert tuples(table.read()) == sort_tuples(expected.items())


def test_small_upserts_do_not_rewrite_large_file_without_matching_keys(table, rows):
    table.upsert(
        rows(*((Random(n).randbytes(16).hex(), 0) for n in range(3000))).coalesce(1)
    )
    (large_file,) = table.last_commit().files
    for key, value in (("a", 1), ("b", 2), ("a", 2)):
        table.upsert(rows((key, value)))
    compact_small_files(table, small_bytes=10_000)
    assert (
        table.last_commit().files[0] == large_file
        and len(table.last_commit().files) == 2
    )
    assert tuples(table.read().groupBy("value").count()) == [(0, 3000), (2, 2)]


def test_external_files_are_read_in_place_and_never_modified(lake, rows, tmp_path):
    table = lake.table("silver/adopting", keys=("key",))
    external_dir = tmp_path / "else where"
    rows(("a", 1), ("b", 1), ("c", 1)).write.parquet(str(external_dir))
    original_files = {path: path.read_bytes() for path in external_dir.iterdir()}
    table.adopt(str(external_dir), {"key": "string", "value": "int"})
    assert not Path(table.path, "data").exists()

    table.upsert(rows(("a", 2)), removing=rows(("b", None)))
    assert tuples(table.read()) == [("a", 2), ("c", 1)]
    compact_small_files(table)
    assert tuples(table.read()) == [("a", 2), ("c", 1)]
    assert not any(
        "where/" in path
        for path in [*table.read().inputFiles(), *list_unreferenced_files(lake)]
    )
    assert {
        path: path.read_bytes() for path in external_dir.iterdir()
    } == original_files


def test_partition_overwrite_clears_selected_partitions_and_preserves_others(
    lake, rows
):
    table = lake.table("by key", partition_by="key")
    table.overwrite(rows(("a", 1), ("b", 1), ("c", 1)))
    untouched_files = {name for name in table.read().inputFiles() if "key=c" in name}
    table.replace_files(
        table.files_of(lambda df: df.filter("key < 'c'")), rows(("a", 2))
    )
    assert tuples(table.read()) == [("a", 2), ("c", 1)]
    assert untouched_files < set(table.read().inputFiles())


def test_silver_conditional_upsert_applies_only_strictly_newer_rows_or_new_keys(
    spark, lake
):
    def make_events(**minutes):
        rows = (
            make_silver_row(order_id, None, at(minute), eta_minutes=len(minutes))
            for order_id, minute in minutes.items()
        )
        return make_silver_df(spark, *rows)

    lake.silver.upsert(make_events(older=5, same=5, newer=5))
    lake.silver.upsert(
        make_events(older=4, same=5, newer=6, unknown=0), only_newer_by=["event_ts"]
    )
    eta_by_order = dict(tuples(lake.silver.read(), "order_id", "eta_minutes"))
    assert eta_by_order == {"older": 3, "same": 3, "newer": 4, "unknown": 4}


@pytest.mark.parametrize("order", [None, ["event_ts"]])
def test_silver_upserts_null_empty_and_duplicate_keys_with_special_characters_in_path(
    spark, lake, tmp_path, order
):
    external_dir = str(tmp_path / "else where+50%é")
    keys = [(None, None), ("", ""), ("a", None), ("twice", "CREATED")]
    existing_keys = [*keys, keys[-1]]
    make_silver_df(
        spark,
        make_silver_row("kept"),
        *(make_silver_row(*key) for key in existing_keys),
    ).repartition(3).write.parquet(external_dir)
    lake.silver.adopt(external_dir, SILVER_FIELDS)
    lake.silver.upsert(make_silver_df(spark), only_newer_by=order)
    lake.silver.upsert(
        make_silver_df(
            spark, *(make_silver_row(*key, at(1), eta_minutes=5) for key in keys)
        ),
        only_newer_by=order,
    )
    expected = [("kept", "CREATED", 30), *((*key, 5) for key in existing_keys)]
    assert tuples(
        lake.silver.read(), "order_id", "status", "eta_minutes"
    ) == sort_tuples(expected)


def test_silver_is_readable_after_deleting_change_feed_and_unreferenced_files(
    spark, lake
):
    silver = lake.silver
    for minutes in ({None: 5, "a": 5}, {None: 6, "": 6}, {"b": 7}, {"a": 4, "c": 8}):
        events = (
            make_silver_row(order_id, None, at(minute))
            for order_id, minute in minutes.items()
        )
        with scratch_scope():
            silver.upsert(make_silver_df(spark, *events), only_newer_by=["event_ts"])
    for file in [
        *list_unreferenced_files(lake),
        *silver.changes(0, silver.last_commit()).inputFiles(),
    ]:
        Path(file.removeprefix("file://")).unlink()
    assert len(list(Path(silver.path).rglob("*.parquet"))) == len(
        silver.last_commit().files
    )
    expected = [(None, at(6)), ("", at(6)), ("a", at(5)), ("b", at(7)), ("c", at(8))]
    assert tuples(silver.read(), "order_id", "event_ts") == expected


def test_silver_change_feed_records_each_change_once_with_previous_values(
    spark, lake, monkeypatch
):
    silver = lake.silver
    silver.upsert(make_silver_df(spark, make_silver_row("a"), make_silver_row("b")))
    updates = make_silver_df(
        spark, make_silver_row("a", when=at(1)), make_silver_row("c", when=at(2))
    )
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(silver, "_commit", lambda *_, **__: 1 / 0)
        silver.upsert(updates, Batch("job", 0))
    silver.upsert(updates, Batch("job", 0))
    changes = silver.changes(1, silver.last_commit())
    assert tuples(changes, "order_id", col("replaced.event_ts").alias("before")) == [
        ("a", at(0)),
        ("c", None),
    ]

    silver.overwrite(updates)
    with pytest.raises(ValueError, match="replaced as a whole"):
        silver.changes(2, silver.last_commit())


def test_table_is_readable_after_deleting_unreferenced_files(lake, rows):
    table = lake.table("live/view", keys=("key",))
    table.upsert(rows(("kept", 0)))
    for value in range(3):
        table.upsert(rows(("a", value)))
    for file in list_unreferenced_files(lake):
        Path(file.removeprefix("file://")).unlink()
    assert len(list(Path(table.path).rglob("*.parquet"))) == len(
        table.last_commit().files
    )
    assert len(list(Path(table.path).rglob("*.json"))) == 1
    assert tuples(table.read()) == [("a", 2), ("kept", 0)]


def test_scratch_scope_removes_only_folders_created_within_it(spark, rows):
    outer_df = materialize(rows(("a", 1)), "outside")
    with scratch_scope():
        inner_folder = ScratchFolder(spark, "inside")
        inner_folder.create()
        assert inner_folder.path.startswith(shared_folder(spark))
    assert not inner_folder.exists()
    assert tuples(outer_df) == [("a", 1)]
