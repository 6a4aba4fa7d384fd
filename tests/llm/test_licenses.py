"""Test license name detection against reference SQL, and template matching on synthetic notices."""

import pytest
from pyspark.sql.functions import explode, inline

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    write_data_dir,
    make_df,
    run_sql,
    table,
)
from tests.support import assert_same_rows, tuples
from tiffin.llm import queries, sql
from tiffin.llm.__main__ import main
from tiffin.llm.licenses import NOTICE_TEMPLATES, LicenseTemplate, with_licenses


def test_license_names_match_reference_sql_on_sample_data(spark, small_data):
    result = queries.license_scan(spark, small_data).toArrow()
    assert_same_rows(
        result,
        run_sql(sql.DETECTED_LICENSES, small_data, "documents"),
        ignore=["labels", "score"],
    )
    for row in result.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0.6 <= row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_detects_adjacent_license_names_and_names_at_text_boundaries(spark, tmp_path):
    texts = [
        "MIT",
        "license",
        "MIT-License mit license,MIT mit LICENSE",
        "general public",
        "license general",
        None,
        "",
    ]
    texts += [
        "a General\nPublic License apache license",
        "ÉMIT license, mit licensed, mİt license",
        "mit 2 license",
    ]
    data_dir = write_data_dir(tmp_path, documents=table(enumerate(texts)))
    expected = run_sql(sql.DETECTED_LICENSES, data_dir, "documents")
    assert expected["n_base"].to_pylist() == [0, 0, 3, 0, 0, 0, 0, 2, 0, 0]
    main(["license_scan", "--data", data_dir, "--output", f"{data_dir}/scanned"])
    assert_same_rows(
        spark.read.parquet(f"{data_dir}/scanned"), expected, ignore=["labels", "score"]
    )


def test_detects_every_notice_including_at_end_of_long_text(spark):
    docs = make_df(
        spark,
        [
            (n, f"{LONG_TEXT if n == 0 else 'intro'} {notice.text}")
            for n, notice in enumerate(NOTICE_TEMPLATES)
        ],
    )
    matches = tuples(
        with_licenses(docs, NOTICE_TEMPLATES).select("doc_id", inline("licenses")),
        "doc_id",
        "template",
        "score",
    )
    assert {(n, n, 1.0) for n in range(len(NOTICE_TEMPLATES))} <= set(matches)


def test_reworded_notice_matches_only_if_key_phrases_are_intact(spark):
    template = LicenseTemplate(
        "made-up",
        "you may {share this work} with any of your friends {without charge} at all times",
    )
    texts = [
        "so you may share this work with any of your very good friends without charge at all times",
        "you may share this work with all of your friends without charge",
        "you may share that work with any of your friends without charge at all times",
        "you may share this work with any of your friends without delay at all times",
        "share this work a b c d e without charge",
        "without charge at all times you may share this work with any of your friends",
    ]
    matches_df = with_licenses(make_df(spark, enumerate(texts)), [template]).select(
        "doc_id", inline("licenses")
    )
    (_, _, extended_score), (_, _, shortened_score) = matches = tuples(
        matches_df, "doc_id", "start", "score"
    )
    assert [match[:2] for match in matches] == [
        (0, 3),
        (1, 2),
    ] and 0.6 < shortened_score < extended_score == 1


def test_weights_words_by_inverse_document_frequency(spark):
    texts = ["key rare", "key x common", *["common"] * 50]
    result_df = with_licenses(
        make_df(spark, enumerate(texts)),
        [LicenseTemplate("made-up", "{key} rare common")],
        min_score=0.3,
    )
    (score_without_common,), (score_without_rare,) = (
        result_df.orderBy("doc_id").select(explode("licenses.score")).collect()
    )
    assert score_without_common > 0.85 and score_without_rare < 0.55


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd rows", "no rows"])
def test_preserves_all_rows_and_columns(spark, rows):
    result_df = with_licenses(make_df(spark, rows, clashing="licenses n_words word"))
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "licenses",
        "n_words",
        "word",
    ]
    expected = [(n, [], "clash") for n in (0, 0, 0, 2, 2, 2, 4, 4, 60_000)]
    assert tuples(result_df, "n_words", "licenses", "word") == (
        expected if rows else []
    )
