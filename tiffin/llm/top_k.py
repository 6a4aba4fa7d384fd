"""Exact top-k search by inner product, using the no-random-access (NRA) algorithm.

Based on Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2003). Each candidate
dimension is a sorted list, which a query scans in descending order if its weight is positive and ascending
otherwise. The scanned entries give each candidate a lower and an upper score bound. A query stops once no
upper bound outside its top k reaches its k-th lower bound, and only those k candidates are scored in full.

Candidates and queries are partitioned into blocks. Each task searches one pair of blocks, so neither side
has to fit in memory, and the per-block results are merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tiffin.llm.arrays import to_matrix
from tiffin.llm.tasks import map_groups
from tiffin.llm.vectors import is_finite
from tiffin.sources.scratch import materialize

# With norms below this, no inner product overflows 64 bits.
_MAX_NORM = 2.0**31
_QUERY_BATCH_SIZE = 128


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` to the integers floor(scale * x), returning ``vec_id`` and ``vector``.

    Drops rows with a null id, vectors that are null or have a null or non-finite component, and
    vectors with a scaled norm of 2^31 or more, whose scores could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    in_range = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < _MAX_NORM**2
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & is_finite(col("embedding")) & in_range
    )
    return valid_df.select(
        col("vec_id").cast("bigint"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_candidates: int = 8192,
    block_queries: int = 16384,
) -> DataFrame:
    """Return the top k candidates for each query: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must come from ``quantize_embeddings``. A candidate with the query's own id is excluded, ties
    go to the smaller id, and a query gets all candidates if there are fewer than k. Rows are deduplicated by
    id, keeping the greatest vector. If either input is empty, so is the result.
    """
    queries, candidates = (
        materialize(
            df.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
        )
        for df in (queries, candidates)
    )
    block_counts = {
        "query_block": max(-(-queries.count() // block_queries), 1),
        "candidate_block": max(-(-candidates.count() // block_candidates), 1),
    }

    def assign_blocks(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        """Hash each row into one block of its own side and replicate it for every block of the other side."""
        return df.withColumns(
            {
                "is_query": lit(df is queries),
                block_col: pmod(xxhash64("vec_id"), lit(block_counts[block_col])).cast(
                    "int"
                ),
            }
        ).withColumn(
            other_block_col,
            explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))),
        )

    block_pairs_df = assign_blocks(queries, *block_counts).unionByName(
        assign_blocks(candidates, *reversed(block_counts))
    )
    schema = "query_id bigint, vec_id bigint, score bigint"
    local_top_k_df = map_groups(
        block_pairs_df,
        [*block_counts],
        lambda block_pair: _search_block_pair(block_pair, k),
        schema,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _search_block_pair(table: pa.Table, k: int) -> pa.Table:
    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = to_matrix(table["vector"], np.int64)
    is_query = table["is_query"].to_numpy()
    query_ids = ids[is_query]
    queries = vectors[is_query]
    candidate_ids = ids[~is_query]
    candidates = vectors[~is_query]

    results = [np.empty((3, 0), np.int64)]
    sorted_lists = SortedLists(candidates) if len(candidates) else None
    for start in range(0, len(queries) if sorted_lists else 0, _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        top_k_mask, _ = sorted_lists.winners(
            queries[batch], query_ids[batch, None] == candidate_ids, k
        )
        query_idx, candidate_idx = np.nonzero(top_k_mask)
        scores = (queries[batch][query_idx] * candidates[candidate_idx]).sum(axis=1)
        results.append(
            np.stack(
                [query_ids[batch][query_idx], candidate_ids[candidate_idx], scores]
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


class SortedLists:
    """Candidates indexed as descending lists: one per dimension, plus one of its negation for negative weights."""

    def __init__(self, candidates: np.ndarray):
        signed_values = np.vstack([candidates.T, -candidates.T])
        self._candidates = np.argsort(-signed_values, axis=1, kind="stable")
        self._values = np.take_along_axis(signed_values, self._candidates, axis=1)

    def winners(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a (query, candidate) mask of the top k non-excluded candidates, and each query's scan depth.

        Ties go to the candidate with the lowest index.
        """
        n_lists, n = self._values.shape
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
        # Scale the bounds by n so that the candidate index can be subtracted as a tiebreaker.
        score_limit = (int(weights.sum(axis=1).max()) * int(self._values.max()) + 2) * n
        exact_dtype = (
            np.float32
            if score_limit < 2**24
            else np.float64 if score_limit < 2**53 else object
        )
        weights, values, candidate_idx = (
            weights.astype(exact_dtype) * n,
            self._values.astype(exact_dtype),
            np.arange(n),
        )

        seen_values = np.zeros((n_lists, n), exact_dtype)
        seen = np.zeros((n_lists, n), bool)
        top_k_mask = ~excluded
        depths = np.zeros(len(queries), np.int64)
        active = np.flatnonzero(top_k_mask.sum(axis=1) > k)
        depth = 0
        squared_gains = np.zeros(n)
        while len(active):
            # Double the depth from k so that easy queries stop early. Near the end, leave a third of the remainder unread.
            scan_range = slice(
                depth, depth := min(max(2 * depth, k, 1), n - (n - depth) // 3)
            )
            np.put_along_axis(
                seen_values,
                self._candidates[:, scan_range],
                values[:, scan_range],
                axis=1,
            )
            np.put_along_axis(seen, self._candidates[:, scan_range], True, axis=1)
            gains = (self._values[:, scan_range] - self._values[:, [-1]]).astype(
                np.float64
            )
            squared_gains += np.bincount(
                self._candidates[:, scan_range].ravel(), gains.ravel() ** 2, n
            )

            # An unseen entry is bounded by the last and the next value of its list.
            min_unseen, max_unseen = values[:, [-1]], values[:, [min(depth, n - 1)]]

            # By Cauchy-Schwarz, no lower bound exceeds this ceiling. A query cannot stop while more than k upper
            # bounds do. A small sample of candidates can show this, which avoids computing bounds for the rest.
            active_weights = weights[active].astype(np.float64)
            sample = slice(8 * k)
            ceiling = active_weights @ min_unseen + np.linalg.norm(
                active_weights, axis=1, keepdims=True
            ) * np.sqrt(squared_gains.max())
            exceeds_ceiling = (
                active_weights
                @ np.where(seen[:, sample], seen_values[:, sample], max_unseen)
                - n
                > ceiling
            )
            to_check = active[
                ((exceeds_ceiling & ~excluded[active, sample]).sum(axis=1) <= k)
                | (depth == n)
            ]
            if not len(to_check):
                continue

            lower, upper = (
                weights[to_check] @ np.where(seen, seen_values, limit)
                for limit in (min_unseen, max_unseen)
            )
            for bound in (lower, upper):
                bound -= candidate_idx.astype(exact_dtype)
                bound[excluded[to_check]] = -score_limit
            kth_lower = np.partition(lower, n - k, axis=1)[:, [n - k]]
            may_qualify = upper >= kth_lower
            is_done = may_qualify.sum(axis=1) == k
            top_k_mask[to_check[is_done]], depths[to_check[is_done]] = (
                may_qualify[is_done],
                depth,
            )
            active = np.setdiff1d(active, to_check[is_done])
        return top_k_mask, depths
