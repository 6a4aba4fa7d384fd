"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

Documents whose sketches match in a band share a bucket. Every pair in a bucket is a candidate, and gets
an edge if the full shingle sets meet the similarity threshold. Bucket sizes are not capped, but candidate
pairs are never materialized:

1. Keep only documents that share a bucket. Partition them into blocks of bounded size, sorted to
   co-locate documents from the same bucket.
2. Verify each block in one task, together with the leader (minimum id) of each of its buckets. This
   connects a duplicate group of any size with linear work.
3. A bucket remains open if it still spans multiple blocks and multiple groups. Compare its blocks
   pairwise, but only where that could merge two groups.

Tasks skip candidates they have already connected, which gives the same result as verifying every pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, greatest, least, struct

from tiffin.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    reduce_rows,
    take_rows,
    to_binary,
    to_lists,
    to_matrix,
)
from tiffin.llm.linking import find_connected_components, with_duplicate_groups
from tiffin.llm.sketches import compute_band_keys, build_shingle_sets, compute_sketches
from tiffin.llm.tasks import map_batches, map_groups, rebatch_by_bytes
from tiffin.operators.joins import fits_broadcast, lookup_join, salted_join
from tiffin.operators.ordered import with_running_aggregates
from tiffin.sources.scratch import materialize, materialize_with_cleanup

_EDGE_SCHEMA = "a bigint, b bigint"
# Fixed overhead added to each document's shingle count, to limit the number of short documents per block.
_WEIGHT_PER_TEXT = 128


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. ``block_shingles`` limits memory per task and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 36
    rows_per_band: int = 6
    seed: int = 0
    block_shingles: int = 1 << 20

    def miss_probability(self, similarity: float) -> float:
        """Estimate the probability that a pair with this similarity shares no bucket (2e-5 at the default threshold)."""
        return (1 - similarity**self.rows_per_band) ** self.bands


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` for every row.

    Texts that are null or contain no words have no shingles and never match. Rows with a null id never
    match either. Rows that share an id form one node with the edges of all their texts. Texts are compared
    in full, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    signatures = materialize(
        _compute_signatures(texts, config, with_sets=False), "sketches"
    )
    groups = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_groups(texts, signatures, config),
        "groups",
    )
    return with_duplicate_groups(
        signatures.select("doc_id", "n_shingles"), groups, "doc_id"
    )


def without_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Drop near duplicates, keeping every row with its group's minimum id. All columns are preserved."""
    duplicate_ids = materialize(
        find_near_duplicates(docs, config).filter(~col("kept")).select("doc_id"),
        "copies",
    )
    build_side = duplicate_ids.hint(
        "broadcast" if fits_broadcast(duplicate_ids) else "shuffle_hash"
    )
    return docs.join(build_side, docs["doc_id"] == build_side["doc_id"], "left_anti")


def _compute_signatures(
    docs: DataFrame, config: MinHashConfig, with_sets: bool
) -> DataFrame:
    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            shingles, offsets = build_shingle_sets(batch["text"], config.shingle_words)
            sketches = compute_sketches(
                shingles, offsets, config.bands * config.rows_per_band, config.seed
            )
            band_keys = compute_band_keys(sketches, config.bands)
            buckets = to_lists(
                band_keys.ravel(), np.arange(len(offsets)) * config.bands
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "buckets": buckets,
            }
            yield pa.record_batch(
                columns
                | ({"shingles": to_binary(shingles, offsets)} if with_sets else {})
            )

    schema = "doc_id bigint, n_shingles bigint, buckets array<bigint>"
    return map_batches(
        docs, sketch_texts, f"{schema}, shingles binary" if with_sets else schema
    )


def _find_duplicate_groups(
    docs: DataFrame, signatures: DataFrame, config: MinHashConfig
) -> DataFrame:
    entries = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    entries = entries.select("doc_id", "n_shingles", explode("buckets").alias("bucket"))
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    shared_buckets = materialize(
        id_ranges.filter(col("leader") < col("last")).drop("last"), "buckets"
    )
    members = materialize(
        lookup_join(entries, shared_buckets, ["bucket"], ["doc_id"], "inner"), "members"
    )

    weight = F.max("n_shingles") + _WEIGHT_PER_TEXT
    candidates = members.groupBy("doc_id").agg(
        F.min("leader").alias("anchor"), weight.alias("weight")
    )
    running_totals = with_running_aggregates(
        candidates, [], ["anchor", "doc_id"], sums={"filled": col("weight")}
    )
    block_id = expr(f"(filled - weight) div {config.block_shingles}")
    blocks = materialize(
        running_totals.select("doc_id", block_id.alias("block")), "blocks"
    )
    members = materialize(
        lookup_join(members.drop("n_shingles"), blocks, ["doc_id"], ["bucket"]),
        "members",
    )

    # Shingle sets are as large as their texts, so recompute them for the few candidates instead of storing them all.
    candidate_docs = lookup_join(
        docs, blocks.select("doc_id"), ["doc_id"], ["text"], "inner"
    )
    # Deduplicate first: blocks are assigned by id, so all copies of a row would land in the same block.
    shingle_sets = materialize(
        _compute_signatures(candidate_docs.distinct(), config, with_sets=True), "sets"
    )

    def verify_block_pairs(block_pairs: DataFrame) -> DataFrame:
        joined = block_pairs.join(shingle_sets.hint("merge"), "doc_id")
        edges = map_groups(
            joined,
            ["low", "high"],
            lambda table: _find_spanning_edges(table, config.percent),
            _EDGE_SCHEMA,
        )
        return materialize(edges, "links")

    with_leaders = explode(array("doc_id", "leader")).alias("doc_id")
    edges = verify_block_pairs(
        members.select(
            col("block").alias("low"), col("block").alias("high"), with_leaders
        ).distinct()
    )
    groups = find_connected_components(edges, "doc_id")
    pending_pairs = _get_pending_block_pairs(
        with_duplicate_groups(members, groups, "doc_id")
    )
    if pending_pairs.isEmpty():
        return groups
    known_edges = groups.select(
        col("doc_id").alias("a"), col("component_id").alias("b")
    )
    return find_connected_components(
        known_edges.unionByName(verify_block_pairs(pending_pairs)), "doc_id"
    )


def _get_pending_block_pairs(members: DataFrame) -> DataFrame:
    """Return the block pairs (``low``, ``high``) still to be compared, with the document ids each pair needs."""
    counts = materialize(
        members.groupBy("bucket", "block", "component_id").count(), "cells"
    )
    stats = counts.groupBy("bucket").agg(
        F.max(struct("count", "component_id"))["component_id"].alias("main"),
        (
            (F.min("block") < F.max("block"))
            & (F.min("component_id") < F.max("component_id"))
        ).alias("open"),
    )
    counts = materialize(
        lookup_join(
            counts,
            materialize(stats.filter("open"), "open"),
            ["bucket"],
            ["block"],
            "inner",
        ),
        "cells",
    )
    # Any cross-group pair has a document outside the bucket's largest group, so that group needs no self-join.
    minority_blocks = (
        counts.filter(col("component_id") != col("main"))
        .groupBy("bucket", col("block").alias("stray_block"))
        .agg(
            F.min("component_id").alias("least"),
            F.max("component_id").alias("greatest"),
        )
    )
    block_columns = "block", "stray_block"
    block_pairs = (
        salted_join(
            counts, minority_blocks, ["bucket"], ["block", "component_id"], "inner"
        )
        .filter(
            (col("component_id") != col("least"))
            | (col("component_id") != col("greatest"))
        )
        .select(
            "bucket",
            least(*block_columns).alias("low"),
            greatest(*block_columns).alias("high"),
        )
        .filter(col("low") < col("high"))
        .distinct()
        .withColumn("block", explode(array("low", "high")))
    )
    pair_members = lookup_join(
        members,
        materialize(block_pairs, "meetings"),
        ["bucket", "block"],
        ["doc_id"],
        "inner",
    )
    return materialize(pair_members.select("low", "high", "doc_id").distinct(), "tiles")


def _find_spanning_edges(docs: pa.Table, threshold_percent: int) -> pa.Table:
    """Return a spanning forest of verified edges, with the same components as verifying every candidate pair."""
    shingles, offsets = from_binary(docs["shingles"], np.uint64)
    sizes = np.diff(offsets)
    _, shingle_ids, shingle_counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    # Shingles unique to one document are in no intersection, and a document with too many cannot meet the threshold.
    is_shared = shingle_counts[shingle_ids] > 1
    shared_counts = reduce_rows(np.add, is_shared, offsets, np.int64)
    shingle_ids = shingle_ids[is_shared]
    offsets = lengths_to_offsets(shared_counts)
    doc_indices = np.flatnonzero(100 * shared_counts >= threshold_percent * sizes)
    sizes = sizes[doc_indices]
    buckets = to_matrix(docs["buckets"], np.int64)[doc_indices]

    components = np.arange(len(doc_indices))
    shingle_mask = np.zeros(len(shingle_counts), bool)
    edges = []
    for i, doc_index in enumerate(doc_indices):
        candidates = i + np.flatnonzero(components[i:] != components[i])
        min_sizes = np.minimum(sizes[candidates], sizes[i])
        max_sizes = np.maximum(sizes[candidates], sizes[i])
        candidates = candidates[100 * min_sizes >= threshold_percent * max_sizes]
        candidates = candidates[(buckets[candidates] == buckets[i]).any(axis=1)]
        if not len(candidates):
            continue
        doc_shingles = shingle_ids[offsets[doc_index] : offsets[doc_index + 1]]
        positions, candidate_offsets = take_rows(offsets, doc_indices[candidates])
        shingle_mask[doc_shingles] = True
        overlap = reduce_rows(
            np.add, shingle_mask[shingle_ids[positions]], candidate_offsets, np.int64
        )
        shingle_mask[doc_shingles] = False
        matches = candidates[
            100 * overlap
            >= threshold_percent * (sizes[i] + sizes[candidates] - overlap)
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges += [(doc_index, doc_indices[j]) for j in matches[first_indices]]
        components[np.isin(components, matched_components)] = components[i]

    a, b = docs["doc_id"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2).T]
    return pa.table({"a": a, "b": b})
