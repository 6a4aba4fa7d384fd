"""Tests for top-k search, checked against brute-force inner products."""

import numpy as np
import pytest

from tests.llm.corpus import EMBEDDINGS_SCHEMA, write_data_dir, make_df, run_sql, table
from tests.support import assert_same_rows, tuples
from tiffin.llm import queries, sql
from tiffin.llm.top_k import SortedLists, quantize_embeddings, top_k


@pytest.mark.parametrize("largest", [0, 1, 200, 10**5, 10**8])
@pytest.mark.parametrize("count", [1, 5, 6, 300])
def test_selects_top_scores_and_breaks_ties_by_lowest_index(largest, count):
    rng = np.random.default_rng(count)
    candidates, query_vectors = (
        rng.integers(-largest, largest + 1, (num_rows, 6)) for num_rows in (count, 20)
    )
    excluded_masks = rng.random((20, count)) < 0.1
    top_k_masks, _ = SortedLists(candidates).winners(query_vectors, excluded_masks, 5)
    for scores, excluded, selected in zip(
        query_vectors @ candidates.T, excluded_masks, top_k_masks
    ):
        expected = [n for n in np.argsort(-scores, kind="stable") if not excluded[n]][
            :5
        ]
        assert np.flatnonzero(selected).tolist() == sorted(expected)


def test_search_stops_early_when_no_unseen_candidate_can_qualify():
    candidates = np.random.default_rng(0).integers(0, 100, (900, 8))
    candidates[:3] += 1000
    top_k_masks, depths = SortedLists(candidates).winners(
        np.ones((1, 8), np.int64), np.zeros((1, 900), bool), 3
    )
    assert np.flatnonzero(top_k_masks).tolist() == [0, 1, 2] and depths[0] < 900


@pytest.mark.parametrize("dominant", [3, 20])
def test_scan_depth_scales_with_dominant_candidate_count(dominant):
    candidates = np.random.default_rng(0).integers(0, 100, (900, 8))
    candidates[-dominant:] += 1000
    top_k_masks, depths = SortedLists(candidates).winners(
        np.ones((1, 8), np.int64), np.zeros((1, 900), bool), 3
    )
    assert np.flatnonzero(top_k_masks).tolist() == sorted(
        np.argsort(-candidates.sum(axis=1), kind="stable")[:3]
    )
    assert depths[0] <= 2 * dominant


def test_query_matches_sql_on_typical_vectors(spark, medium_data):
    expected = run_sql(sql.TOP_K_INNER_PRODUCTS, medium_data, "embeddings")
    assert_same_rows(queries.exact_top_k(spark, medium_data), expected)


def test_small_blocks_with_ties_and_duplicates_match_sql(spark, tmp_path):
    vectors = np.random.default_rng(1).integers(-2, 3, (600, 3)) / 300
    vectors[::3] = 0.01
    rows = list(zip(range(-100, 500), vectors.tolist()))
    quantized = quantize_embeddings(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    actual = top_k(
        quantized.filter("vec_id % 50 = 0"),
        quantized,
        5,
        block_candidates=70,
        block_queries=2,
    )
    data_dir = write_data_dir(tmp_path, embeddings=table(rows, EMBEDDINGS_SCHEMA))
    assert_same_rows(actual, run_sql(sql.TOP_K_INNER_PRODUCTS, data_dir, "embeddings"))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [float("nan")]),
        (4, [float("-inf")]),
        (5, [1e300]),
        (None, [1.0]),
    ]
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (6, []),
        (7, [0.5]),
        (7, [0.5]),
        (8, [0.0, 1.0, 9.0]),
        *invalid_rows,
    ]
    quantized = quantize_embeddings(
        make_df(spark, rows, EMBEDDINGS_SCHEMA, clashing="vector rank score is_query")
    )
    assert tuples(top_k(quantized.filter("vec_id < 6"), quantized, 5)) == [
        (0, 1, 7, 256 * 128),
        (0, 2, 6, 0),
        (0, 3, 8, -256),
    ]
    assert (
        top_k(quantized.limit(0), quantized, 5).isEmpty()
        and top_k(quantized, quantized.limit(0), 5).isEmpty()
    )
