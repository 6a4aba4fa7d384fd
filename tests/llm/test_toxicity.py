"""Tests for the toxicity model: gradients, held-out accuracy and windowing. The insults are made-up words."""

from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LABELS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    write_data_dir,
    make_df,
    generate_text,
    table,
)
from tests.support import tuples
from tiffin.llm import queries, recurrent, toxicity
from tiffin.llm.toxicity import TrainingConfig, fit, train_toxicity, with_toxicity


def make_examples(count):
    """Generate texts where every third one contains a word prefixed with the made-up insult."""
    rng = Random(0)
    insults = (
        f"grobnak{generate_text(rng, 1)}" if n % 3 == 0 else "" for n in range(count)
    )
    return [
        f"{generate_text(rng, rng.randint(0, 60))} {insult} {generate_text(rng, rng.randint(1, 60))}"
        for insult in insults
    ]


@pytest.fixture(scope="module")
def model():
    return fit(pa.array(make_examples(300)), np.arange(300) % 3 == 0)


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, weight.shape)
        for name, weight in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_outputs = rng.normal(size=4)
    gradients, d_inputs = recurrent.backward(
        weights, recurrent.forward(weights, inputs, mask, True)[1], d_outputs
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = recurrent.forward(weights, inputs, mask)[0] @ d_outputs
            values[index] += 1e-7
            after = recurrent.forward(weights, inputs, mask)[0] @ d_outputs
            values[index] -= 1e-7
            assert (after - before) / 1e-7 == pytest.approx(gradient[index], abs=1e-5)


def test_detects_unseen_spelling_at_any_position(model):
    words = generate_text(Random(1), 100).split()
    texts = [" ".join([*words[:i], "GROBNAKish!", *words[i:]]) for i in range(101)]
    assert (
        np.min(model.score(pa.array([*texts, "grobnakish", f"{LONG_TEXT} grobnakish"])))
        >= 0.7
    )
    assert (
        np.max(
            model.score(pa.array([" ".join(words), LONG_TEXT, "quite unknown words"]))
        )
        < 0.3
    )


def test_network_learns_word_order():
    rng, toxic = Random(2), np.arange(900) % 2 == 0
    texts = pa.array(
        [
            f"{generate_text(rng, 5)} {'zig zag' if label else 'zag zig'} {generate_text(rng, 5)}"
            for label in toxic
        ]
    )
    trained = fit(
        texts[:700], toxic[:700], TrainingConfig(window=16, stride=12, steps=400)
    )
    assert (
        (np.asarray(trained.score(texts[700:])) >= 0.5) == toxic[700:]
    ).mean() >= 0.9


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    scored = queries.toxicity_scores(spark, medium_data).toPandas()
    assert len(scored) == 10_000 and scored["score"].between(0, 1).all()
    assert (scored["predicted"] == (scored["score"] >= 0.7)).all()
    held_out = scored[scored["held_out"]].merge(
        pd.read_parquet(f"{medium_data}/labels.parquet")
    )
    positive_rates = held_out.groupby("toxic")["predicted"].mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.02


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def compute_scores(labels):
        data_dir = write_data_dir(
            tmp_path,
            documents=table(enumerate(make_examples(90))),
            labels=table(labels, LABELS_SCHEMA),
        )
        return tuples(queries.toxicity_scores(spark, data_dir))

    baseline = compute_scores([(n, int(n % 3 == 0)) for n in range(90)])
    assert (
        compute_scores(
            [(n, int((n % 3 == 0) != held_out)) for n, held_out, *_ in baseline]
        )
        == baseline
    )


def test_training_sample_respects_limits_and_skips_invalid_rows(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "fit",
        lambda texts, toxic, _: dict(zip(texts.to_pylist(), toxic, strict=True)),
    )
    docs = make_df(spark, EDGE_CASE_DOCUMENTS, clashing="toxic draw bytes")
    labels = make_df(
        spark,
        [(1, 1), (2, None), (4, 1), (None, 1), (5, 0), (5, 1), (99, 1), (3, 0)],
        LABELS_SCHEMA,
        "text",
    )
    assert train_toxicity(docs, labels, TrainingConfig(max_bytes=1000)) == {
        "said twice": True,
        " \n\t": False,
    }
    large_inputs = make_df(spark, enumerate(make_examples(90))), make_df(
        spark, [(n, n % 2) for n in range(90)], LABELS_SCHEMA
    )
    assert (
        sorted(train_toxicity(*large_inputs, TrainingConfig(max_examples=10)).values())
        == [False] * 5 + [True] * 5
    )


def test_scores_every_row_even_without_training_examples(spark, model):
    untrained = train_toxicity(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    for scorer in (model, untrained):
        scores = tuples(
            with_toxicity(
                make_df(spark, EDGE_CASE_DOCUMENTS, clashing="toxicity"), scorer
            ),
            "doc_id",
            "toxicity",
        )
        assert len(scores) == len(EDGE_CASE_DOCUMENTS)
        assert all(
            score == 0 if doc_id in (1, 2, 3) else 0 <= score < 0.7
            for doc_id, score in scores
        )
    assert with_toxicity(make_df(spark, []), model).isEmpty()
