"""Test embedding deduplication against a brute-force all-pairs reference."""

import numpy as np
import pytest

from tests.llm.corpus import EMBEDDINGS_SCHEMA, write_data_dir, make_df, run_sql, table
from tests.support import assert_same_rows, changed_settings, tuples
from tiffin.llm import embedding_dedup, queries, sql
from tiffin.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    estimate_initial_passes,
)


def rotate_vectors(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_query_matches_reference_sql_on_sample_data(spark, small_data):
    assert_same_rows(
        queries.embedding_dedup(spark, small_data),
        run_sql(sql.SIMILAR_VECTORS, small_data, "embeddings"),
    )


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_pairs_in_clusters_larger_than_window_or_block(spark, tmp_path):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(200, 32))
    chain = [originals[:1]]
    for _ in range(12):
        chain.append(rotate_vectors(rng, chain[-1], 0.93))
    cluster_specs = (1, 150, 1), (2, 150, 0.99), (2, 60, 0.94)
    clusters = [
        rotate_vectors(rng, originals[[centre] * size], cosine)
        for centre, size, cosine in cluster_specs
    ]
    vectors = np.vstack(
        [originals, *chain, *clusters, rotate_vectors(rng, originals[3:20], 0.8999)]
    )
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), window=32, recall=0.9999, block_rows=40
    )
    data_dir = write_data_dir(tmp_path, embeddings=table(rows, EMBEDDINGS_SCHEMA))
    assert_same_rows(result_df, run_sql(sql.SIMILAR_VECTORS, data_dir, "embeddings"))


def test_finds_isolated_pairs_at_threshold_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1000, 64))
    vectors_df = make_df(
        spark,
        enumerate(
            np.vstack([originals, rotate_vectors(rng, originals, 0.9001)]).tolist()
        ),
        EMBEDDINGS_SCHEMA,
    )
    result = tuples(find_near_duplicate_vectors(vectors_df, window=64, recall=0.95))
    assert all(
        component_id in (vec_id, vec_id - 1000) for vec_id, _, component_id, _ in result
    )
    assert sum(n_links for _, n_links, *_ in result) / 2000 >= 0.95
    small_partition_settings = {
        "spark.sql.shuffle.partitions": "60",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with changed_settings(spark, small_partition_settings):
        assert (
            tuples(find_near_duplicate_vectors(vectors_df, window=64, recall=0.95))
            == result
        )
    passes_small, passes_medium, passes_large = (
        estimate_initial_passes(count, 0.9, 64, 0.95) for count in (10, 10**4, 10**9)
    )
    assert 1 == passes_small < passes_medium < passes_large


@pytest.mark.parametrize(
    "pass_cost", [2048, 8], ids=["compared in blocks", "in further passes"]
)
def test_finds_isolated_pairs_within_loose_cluster(spark, monkeypatch, pass_cost):
    monkeypatch.setattr(
        embedding_dedup, "_COMPARISONS_PER_PASS", pass_cost, raising=False
    )
    rng = np.random.default_rng(3)
    originals = rotate_vectors(rng, rng.normal(size=(500, 63)), 1)
    # A third of the rows have a cosine similarity of about 0.75 to each other, and 0.905 to one near-duplicate.
    residuals = np.vstack([originals, rotate_vectors(rng, originals, 0.62)]) / 2
    vectors = np.vstack(
        [
            np.hstack([np.full((1000, 1), 0.75**0.5), residuals]),
            rng.normal(size=(2000, 64)),
        ]
    )
    result = tuples(
        find_near_duplicate_vectors(
            make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), window=16
        )
    )
    component_ids = np.array([component_id for _, _, component_id, _ in result])
    assert (component_ids[:500] == component_ids[500:1000]).mean() >= 0.99
    assert component_ids[1000:].tolist() == list(range(1000, 3000))


def test_finds_single_edge_between_two_duplicate_clusters(spark, tmp_path):
    angles = np.repeat(
        [0, 1e-4, np.arccos(0.9) + 0.5e-4, np.arccos(0.9) + 1.5e-4, 2],
        [100, 1, 1, 100, 100],
    )
    rows = list(enumerate(np.column_stack([np.cos(angles), np.sin(angles)]).tolist()))
    rows = [(vec_id * 37 % 302, vector) for vec_id, vector in rows]
    result_df = find_near_duplicate_vectors(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), window=8, block_rows=40
    )
    data_dir = write_data_dir(tmp_path, embeddings=table(rows, EMBEDDINGS_SCHEMA))
    assert_same_rows(result_df, run_sql(sql.SIMILAR_VECTORS, data_dir, "embeddings"))


@pytest.mark.parametrize(
    "outlier", [1, 300], ids=["even components", "one large component"]
)
def test_classifies_pairs_within_rounding_error_of_threshold_exactly(spark, outlier):
    rng = np.random.default_rng(2)
    originals = (
        rng.normal(size=(60, 256)) * np.where(np.eye(60, 256), outlier, 1)
        + np.eye(60, 256) * outlier
    )
    cosines = 0.9 + np.resize([1e-12, -1e-12, 1e-4, -1e-4], (60, 1))
    vectors = np.vstack([originals, rotate_vectors(rng, originals, cosines)])
    duplicates_df = find_near_duplicate_vectors(
        make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    ).filter("NOT kept")
    assert tuples(duplicates_df) == [(60 + n, 1, n, False) for n in range(0, 60, 2)]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1e300]),
        (12, [1e-300, 0.0, 0.0]),
        (13, [-1.0]),
        (None, [1.0]),
    ]
    result_df = find_near_duplicate_vectors(
        make_df(
            spark,
            [*enumerate(invalid_vectors), *valid_rows],
            EMBEDDINGS_SCHEMA,
            "pass key b kept n_links",
        )
    )
    expected_matches = [
        (10, 2, 10, True),
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 2, 10, False),
    ]
    assert tuples(result_df) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(7)),
        *expected_matches,
        (13, 0, 13, True),
    ]


def test_empty_input_returns_empty_output(spark):
    assert find_near_duplicate_vectors(make_df(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()
