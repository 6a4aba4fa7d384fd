"""Test language identification against a per-word reference implementation and on held-out documents."""

import math
import pickle
from collections import Counter, defaultdict
from random import Random

import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    write_data_dir,
    make_df,
    generate_text,
    table,
)
from tests.support import tuples
from tiffin.llm import queries
from tiffin.llm.language import train_language_model, with_language

EXAMPLES = [
    (n, generate_text(Random(n), 30, language), language)
    for n, language in enumerate([*SYLLABLES] * 10)
]


def extract_features(word, ngram_size):
    padded = f" {word} " if ngram_size > 1 else word
    return (
        [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
        if ngram_size
        else [word]
    )


def reference_scores(word):
    for ngram_size in (0, 4, 3, 2, 1):
        counts_by_language = defaultdict(Counter)
        for _, text, language in EXAMPLES:
            counts_by_language[language].update(
                feature
                for token in text.split()
                for feature in extract_features(token, ngram_size)
            )
        if known_features := [
            feature
            for feature in extract_features(word, ngram_size)
            if any(feature in counts for counts in counts_by_language.values())
        ]:
            frequency_floor = (
                min(
                    min(counts.values()) / counts.total()
                    for counts in counts_by_language.values()
                )
                / 10
            )
            frequencies = (
                [counts[feature] / counts.total() for feature in known_features]
                for counts in counts_by_language.values()
            )
            log_ratios = (
                [
                    math.log(max(frequency / frequency_floor, 1))
                    for frequency in lang_frequencies
                ]
                for lang_frequencies in frequencies
            )
            return [
                sum(lang_log_ratios) / len(known_features)
                for lang_log_ratios in log_ratios
            ]
    return [0] * len(SYLLABLES)


@pytest.mark.usefixtures("as_if_large")
def test_scores_whole_word_or_backs_off_to_longest_known_ngrams(spark):
    model = train_language_model(make_df(spark, EXAMPLES))
    words = [
        EXAMPLES[0][1].split()[0],
        "kakakakakaka",
        "schubergkari",
        "xkarx",
        "xkax",
        "xüx",
        "xyx",
    ]
    for word, scores in zip(words, model.word_scores(pa.array(words)).T):
        assert scores == pytest.approx(reference_scores(word), rel=1e-5)


def test_small_model_respects_max_entries_and_still_backs_off(spark):
    model = train_language_model(make_df(spark, EXAMPLES), max_entries=300)
    assert (
        sum(len(frequency_table._gains) for frequency_table in model.frequencies) <= 300
    )
    texts = pa.array(
        [generate_text(Random(99), 20, language) for language in SYLLABLES]
    )
    assert model.identify(texts).field("lang_pred").to_pylist() == list(SYLLABLES)


def test_scores_are_unchanged_when_model_exceeds_broadcast_limit(spark):
    training_df = make_df(spark, [*EXAMPLES, (30, "schubergwazel", "aa")])
    texts = [
        "schubergwazel",
        "xkarx xkarx schu",
        "xüx ka",
        "kakakakakaka wa",
        "漢字",
        "",
        None,
        EXAMPLES[1][1],
    ]
    docs = make_df(
        spark, [*enumerate(texts), (0, texts[0])], clashing="row word lang_score"
    )
    broadcast_rows, joined_rows = (
        tuples(
            with_language(
                docs, train_language_model(training_df, max_entries=max_entries)
            ),
            "doc_id",
            "lang_pred",
            "lang_score",
        )
        for max_entries in (10**6, 300)
    )
    assert [row[:2] for row in joined_rows] == [
        row[:2] for row in broadcast_rows
    ] and joined_rows[0][1] == "aa"
    assert [row[2] for row in joined_rows] == pytest.approx(
        [row[2] for row in broadcast_rows], rel=1e-9
    )


def test_model_within_max_entries_retains_rarest_word(spark):
    model = train_language_model(
        make_df(spark, [(1, "ka " * 1000 + "zelwa", "aa"), (2, "zel wa", "bb")]),
        max_entries=300,
    )
    assert model.identify(pa.array(["zelwa"])).field("lang_pred").to_pylist() == ["aa"]


def test_large_model_is_collected_in_batches_and_compacted_without_losing_words(
    spark, monkeypatch
):
    # Synthetic vocabulary: mapping each id's digits to letters gives a word that is unique to one language.
    training_df = spark.range(700_000).selectExpr(
        "translate(string(id), '0123456789', 'abcdefghij') AS text",
        "string(id % 3) AS lang",
    )
    original_to_arrow = type(training_df).toArrow
    batch_sizes = []
    words = original_to_arrow(training_df)["text"].combine_chunks()

    def spy_to_arrow(df):
        batch = original_to_arrow(df)
        batch_sizes.append(len(batch))
        return batch

    monkeypatch.setattr(type(training_df), "toArrow", spy_to_arrow)
    model = train_language_model(training_df)
    assert max(batch_sizes) < len(words) / 2
    assert len(pickle.dumps(model)) < 18 * sum(batch_sizes)
    assert (model.word_scores(words) > 0).T.nonzero()[1].tolist() == [
        n % 3 for n in range(len(words))
    ]


def test_query_is_accurate_on_held_out_documents(spark, small_data):
    predictions = (
        queries.language_id(spark, small_data)
        .toPandas()
        .merge(pd.read_parquet(f"{small_data}/documents.parquet"))
    )
    held_out = predictions[predictions["held_out"]]
    assert len(predictions) == 1000 and predictions["score"].between(0, 1).all()
    assert (
        200 < len(held_out) < 300
        and (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    baseline = tuples(
        queries.language_id(spark, write_data_dir(tmp_path, documents=table(EXAMPLES)))
    )
    relabelled = [
        (n, text, "zz" if row[1] else language)
        for (n, text, language), row in zip(EXAMPLES, baseline)
    ]
    assert (
        tuples(
            queries.language_id(
                spark, write_data_dir(tmp_path, documents=table(relabelled))
            )
        )
        == baseline
    )


def test_edge_case_rows_are_ignored_in_training_and_get_expected_predictions(spark):
    mixed_language_text = f"{generate_text(Random(0), 2000)} {generate_text(Random(0), 5000, 'cc').upper()}"
    edge_case_rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, "42 … 🙂 ́", "dd"),
        (8, "漢字"),
        (9, mixed_language_text),
        (10, None, "ee"),
    ]
    docs = make_df(spark, edge_case_rows, clashing="lang_pred lang_score count")
    model = train_language_model(
        docs.unionByName(make_df(spark, EXAMPLES), allowMissingColumns=True)
    )
    predictions = tuples(
        with_language(docs, model), "doc_id", "lang_pred", "lang_score"
    )
    assert model.languages == list(SYLLABLES) and len(predictions) == len(
        edge_case_rows
    )
    assert [row for row in predictions if row[1] == "und"] == [
        (n, "und", 0) for n in (1, 2, 3, 7, 10)
    ]
    assert {(4, "aa", 1), (8, "aa", 1 / 3), (9, "cc", 1)} <= set(predictions)

    assert set(
        tuples(
            with_language(docs, train_language_model(make_df(spark, []))), "lang_pred"
        )
    ) == {("und",)}
    assert with_language(make_df(spark, []), model).isEmpty()
