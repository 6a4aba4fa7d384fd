"""Tests for data mixing: hand-computed token budgets and samples that fill them exactly."""

from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import pytest

from tests.support import tuples
from tiffin.llm import queries, recipe
from tiffin.llm.mixing import MixtureConfig, compute_leaf_budgets, sample_mixture

FIELDS = "doc_id long, domain string, lang string, source string, n_tokens long"
AVAILABLE_BY_SOURCE = {
    ("web", "en", "big"): 10_000,
    ("web", "en", "small"): 50,
    ("web", "fr", "big"): 100,
    ("books", "en", "one"): 1000,
}
WEIGHTS = {("web",): 3, ("books",): 1, ("web", "en"): 2}


@pytest.mark.parametrize(
    ("mixture", "budgets"),
    [
        (MixtureConfig(WEIGHTS, tokens=120), [30, 30, 30, 30]),
        (MixtureConfig(WEIGHTS, tokens=400), [150, 50, 100, 100]),
        (MixtureConfig(WEIGHTS, tokens=1200), [750, 50, 100, 300]),
        (MixtureConfig(WEIGHTS, tokens=1200, max_epochs=2), [600, 100, 200, 300]),
        (MixtureConfig(WEIGHTS, tokens=8000), [6850, 50, 100, 1000]),
        (
            MixtureConfig(WEIGHTS | {("web", "en", "big"): 0}, share=0.1),
            [0, 50, 100, 965],
        ),
        (MixtureConfig(WEIGHTS, tokens=10**13), [10_000, 50, 100, 1000]),
    ],
    ids=[
        "by weight",
        "a source short",
        "a language short",
        "two epochs",
        "a domain short",
        "no weight",
        "all short",
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, mixture, budgets
):
    docs = spark.createDataFrame(
        [
            (n, *leaf, tokens)
            for n, (leaf, tokens) in enumerate(AVAILABLE_BY_SOURCE.items())
        ],
        FIELDS,
    )
    assert {
        row[:3]: row[4] for row in tuples(compute_leaf_budgets(docs, mixture))
    } == dict(zip(AVAILABLE_BY_SOURCE, budgets))


@pytest.mark.usefixtures("as_if_large")
def test_sibling_budgets_share_one_cap_across_tasks(spark):
    rng = Random(1)
    rows = [(n, "web", "en", f"host{n}", rng.randint(1, 400)) for n in range(3000)]
    mixture = MixtureConfig(tokens=400_001, default_weight=0.1)
    leaves = tuples(
        compute_leaf_budgets(spark.createDataFrame(rows, FIELDS), mixture),
        "supply",
        "budget",
    )
    cap = max(
        cap
        for cap in range(400)
        if sum(min(row[4], cap) for row in rows) <= mixture.tokens
    )
    assert len(leaves) == 3000 and sum(budget for _, budget in leaves) == mixture.tokens
    assert all(
        min(supply, cap) <= budget <= min(supply, cap + 1) for supply, budget in leaves
    )


@pytest.mark.usefixtures("as_if_large")
def test_seeded_sampling_fills_each_leaf_budget_exactly(spark):
    rng = Random(0)
    leaves = [("web", "en", "hot")] * 12 + [
        ("web", "en", None),
        ("web", None, "a"),
        (None, "fr", "b"),
    ]
    rows = [(n, *rng.choice(leaves), rng.randint(1, 50)) for n in range(900)]
    docs = spark.createDataFrame(rows, FIELDS)
    mixture = MixtureConfig({(None,): 0.3}, tokens=15_001, max_epochs=3)
    columns = (
        "domain",
        "lang",
        "source",
        "start",
        "epoch",
        "doc_id",
        "n_tokens",
        "tokens_taken",
    )
    sampled = tuples(sample_mixture(docs, mixture), *columns)

    tokens_by_leaf = Counter()
    ids_by_leaf_epoch = defaultdict(list)
    for *leaf, start, epoch, doc_id, n_tokens, tokens_taken in sampled:
        assert start == tokens_by_leaf[tuple(leaf)] and 0 < tokens_taken <= n_tokens
        tokens_by_leaf[tuple(leaf)] += tokens_taken
        ids_by_leaf_epoch[tuple(leaf), epoch].append(doc_id)
    assert (
        tokens_by_leaf
        == {row[:3]: row[4] for row in tuples(compute_leaf_budgets(docs, mixture))}
        and tokens_by_leaf.total() == 15_001
    )
    for (leaf, epoch), doc_ids in ids_by_leaf_epoch.items():
        assert len(set(doc_ids)) == len(doc_ids) and doc_ids != ids_by_leaf_epoch.get(
            (leaf, epoch + 1)
        )
        assert (leaf, epoch + 1) not in ids_by_leaf_epoch or set(doc_ids) == {
            row[0] for row in rows if row[1:4] == leaf
        }
    assert {epoch for _, epoch in ids_by_leaf_epoch} == {0, 1, 2}
    assert tuples(sample_mixture(docs.repartition(3), mixture), *columns) == sampled
    assert tuples(sample_mixture(docs, replace(mixture, seed=1)), *columns) != sampled


def test_handles_edge_cases_and_empty_input(spark):
    rows = [(None, 5), (1, 5), (1, 5), (2, None), (3, 0), (4, 10**12)]
    rows = [(doc_id, None, None, None, n_tokens, "x", "x") for doc_id, n_tokens in rows]
    docs = spark.createDataFrame(rows, f"{FIELDS}, row string, start string")
    actual = tuples(
        sample_mixture(docs, MixtureConfig()), "doc_id", "row", "epoch", "tokens_taken"
    )
    assert actual == [
        (None, "x", 0, 5),
        (1, "x", 0, 5),
        (1, "x", 0, 5),
        (4, "x", 0, 10**12),
    ]
    assert sample_mixture(docs.limit(0), MixtureConfig(tokens=10)).isEmpty()
    with pytest.raises(ValueError, match="must not be negative"):
        MixtureConfig({("web",): -1})


def test_query_matches_domain_weights(spark, small_data):
    tokens_by_domain = dict(
        queries.source_mixing(spark, small_data)
        .groupBy("domain")
        .sum("tokens_taken")
        .collect()
    )
    shares = {
        domain: 100 * tokens / sum(tokens_by_domain.values())
        for domain, tokens in tokens_by_domain.items()
    }
    assert shares == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.001)
