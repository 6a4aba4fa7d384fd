"""Test MinHash deduplication against a brute-force all-pairs reference, and check sketch accuracy."""

from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    run_sql,
    reference_connected_components,
)
from tests.support import assert_same_rows, tuples
from tiffin.llm import queries, sql
from tiffin.llm.arrays import splitmix64
from tiffin.llm.minhash import (
    MinHashConfig,
    find_near_duplicates,
    without_near_duplicates,
)
from tiffin.llm.sketches import compute_band_keys, build_shingle_sets, compute_sketches


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def are_similar(a, b):
    return bool(a) and 100 * len(a & b) >= 80 * len(a | b)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng, 1, "bb")
    return " ".join(words)


@pytest.fixture(scope="module")
def families():
    """Generate exact duplicates, borderline near-duplicates, an edit chain, and dissimilar texts sharing a passage."""
    rng = Random(0)
    duplicate_text, base_text, shared_passage, *chain = (
        generate_text(rng, 60) for _ in range(4)
    )
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = (
        [duplicate_text] * 120
        + [apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(100)]
        + chain
    )
    for _ in range(40):
        texts += [
            text := f"{shared_passage} {generate_text(rng, 14)}",
            apply_random_edits(rng, text, 4),
        ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_sets_contain_distinct_shingles_per_text(width):
    texts = [
        None,
        "a",
        "A",
        "",
        "a b",
        "b a",
        "a\tB a\nb  a b a b",
        " ",
        "É é",
        "a b c d e f",
        "ab",
    ]
    shingles, offsets = build_shingle_sets(pa.array(texts), width)
    actual = map(set, np.split(shingles, offsets[1:-1]))
    expected = [get_shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    for (actual_a, expected_a), (actual_b, expected_b) in combinations(
        zip(actual, expected), 2
    ):
        assert len(actual_a & actual_b) == len(expected_a & expected_b)


@pytest.mark.parametrize("union", [5, 100, 5000])
def test_sketches_have_no_empty_bins_and_are_as_accurate_as_independent_hashes(union):
    num_bins = 128
    num_pairs = 400
    set_size = union * 4 // 5
    elements = splitmix64(np.arange(num_pairs * union, dtype=np.uint64)).reshape(
        num_pairs, union
    )
    a, b = (
        compute_sketches(subsets.ravel(), np.arange(num_pairs + 1) * set_size, num_bins)
        for subsets in (elements[:, :set_size], elements[:, -set_size:])
    )
    estimates = (a == b).mean(axis=1)
    assert estimates.mean() == pytest.approx(
        0.6, abs=0.01
    ) and estimates.std() <= 1.1 * np.sqrt(0.6 * 0.4 / num_bins)
    assert (
        compute_sketches(elements[:, 0], np.arange(num_pairs + 1), num_bins).max()
        < np.iinfo(np.uint64).max
    )


def test_query_matches_reference_sql_on_sample_data(spark, small_data):
    assert MinHashConfig().miss_probability(0.8) < 2e-5
    assert_same_rows(
        queries.minhash_dedup(spark, small_data),
        run_sql(sql.SIMILAR_TEXTS, small_data, "documents"),
    )


@pytest.mark.usefixtures("as_if_large")
def test_components_spanning_many_blocks_match_brute_force(spark, families):
    shingle_sets = [get_shingles(text, 2) for text in families]
    edges = (
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if are_similar(shingle_sets[a], shingle_sets[b])
    )
    components = reference_connected_components(range(len(shingle_sets)), edges)
    result_df = find_near_duplicates(
        make_df(spark, enumerate(families)),
        MinHashConfig(shingle_words=2, block_shingles=4000),
    )
    assert tuples(result_df) == [
        (n, len(shingle_sets[n]), component_id, n == component_id)
        for n, component_id in sorted(components.items())
    ]


def test_finds_candidate_pairs_that_share_only_one_bucket(spark, families):
    config = replace(
        MinHashConfig(shingle_words=2, block_shingles=1000), bands=1, rows_per_band=1
    )
    shingle_sets = [get_shingles(text, 2) for text in families]
    buckets = compute_band_keys(
        compute_sketches(*build_shingle_sets(pa.array(families), 2), bins=1), bands=1
    )
    candidates = (
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if buckets[a] == buckets[b]
    )
    edges = (
        (a, b) for a, b in candidates if are_similar(shingle_sets[a], shingle_sets[b])
    )
    result_df = find_near_duplicates(make_df(spark, enumerate(families)), config)
    assert dict(
        tuples(result_df, "doc_id", "component_id")
    ) == reference_connected_components(range(len(shingle_sets)), edges)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, f"{LONG_TEXT} end"),
        (8, "No id at all"),
        (9, "ONE  text"),
        (10, ""),
        (11, None),
    ]
    # Jaccard similarity is 4/5 for documents 12 and 13 (exactly the threshold), and 5/7 for 13 and 14.
    rows += [
        (12, "a b c d e f g h"),
        (13, "a b c d e f g h i"),
        (14, "a b c d e f g h i j k"),
    ]
    docs = make_df(spark, rows, clashing="bucket kept component_id n_shingles")
    result_df = find_near_duplicates(docs)
    assert result_df.count() == len(rows)
    assert tuples(result_df.filter("NOT kept"), "doc_id", "component_id") == [
        (7, 4),
        (9, 6),
        (13, 12),
    ]
    assert_same_rows(
        without_near_duplicates(docs),
        docs.filter("doc_id IS NULL OR doc_id NOT IN (7, 9, 13)"),
    )


def test_empty_input_returns_empty_output(spark):
    assert find_near_duplicates(make_df(spark, [])).isEmpty()
