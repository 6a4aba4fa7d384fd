"""Tests for idempotent retries: tasks that fail after writing output must not change results or duplicate records."""

import gzip

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.llm.corpus import PAGES_SCHEMA, make_df
from tests.support import tuples
from tiffin.llm import queries, tasks
from tiffin.llm.warc import write_archive


def fail_first_attempts(monkeypatch, marker_dir):
    """Fail each kernel's first attempt after it writes all its files and rows, leaving a marker file per failure."""

    def yield_then_fail(results):
        yield from results
        if (task := TaskContext.get()).attemptNumber() == 0:
            (marker_dir / f"{task.taskAttemptId()}.lost").touch()
            raise ConnectionError("this attempt is lost on purpose")

    monkeypatch.setattr(tasks, "_then_release", yield_then_fail)
    monkeypatch.setattr(tasks, "_keeping_memory", yield_then_fail)


@pytest.mark.parametrize(
    "job", [queries.token_store, queries.warc_archive, corpus_pipeline.run]
)
def test_task_retries_do_not_change_job_output(
    spark, small_data, monkeypatch, tmp_path, job
):
    expected = tuples(job(spark, small_data).drop("ids"))
    fail_first_attempts(monkeypatch, tmp_path)
    assert tuples(job(spark, small_data).drop("ids")) == expected
    assert any(tmp_path.glob("*.lost"))


def test_task_retries_do_not_duplicate_archive_records(spark, monkeypatch, tmp_path):
    pages = make_df(
        spark,
        [(n, f"http://example.com/{n}", f"<p>{n}</p>") for n in range(40)],
        PAGES_SCHEMA,
    ).repartition(4)
    fail_first_attempts(monkeypatch, tmp_path)
    write_archive(pages, str(tmp_path / "archive"))
    records = b"".join(
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("archive/*.warc.gz")
    )
    assert records.count(b"WARC-Type: response") == 40
    assert any(tmp_path.glob("*.lost"))
