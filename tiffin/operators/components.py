"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). At each
level, every node picks the lowest-hash node it is known to reach as its representative, and nodes with
the same representative are merged. The graph shrinks by a constant factor per level, so even a long chain
takes a logarithmic number of levels. Reachability is computed within fixed-size batches of edges,
so a node's neighbours never have to be collected in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tiffin.operators.joins import fits_broadcast, lookup_join
from tiffin.sources.scratch import materialize

EDGES_PER_BATCH = 1_000_000


def with_components(
    nodes: DataFrame, edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Add a ``component`` id for each ``node``; two nodes share an id if and only if they are connected.

    ``edges`` has columns ``a`` and ``b``, is undirected, and may contain duplicates. The id is an
    arbitrary node of the component.
    """
    levels = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, len(levels), edges_per_batch), "leaders"
        )
        can_broadcast = fits_broadcast(representatives)
        levels.append((representatives, can_broadcast))
        edges = _deduplicate_edges(
            _relabel_nodes(edges, ["a", "b"], representatives, can_broadcast)
        )

    labelled_df = nodes.withColumn("component", col("node"))
    if not levels:
        return labelled_df
    # Compose the mappings starting from the last level, because it is the smallest.
    roots, can_broadcast = levels.pop()
    for representatives, can_broadcast_level in reversed(levels):
        roots = _relabel_nodes(representatives, ["leader"], roots, can_broadcast)
        can_broadcast = can_broadcast_level
    return materialize(
        _relabel_nodes(labelled_df, ["component"], roots, can_broadcast), "components"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(
        edges.filter(col("a") != col("b")).select(*endpoints).distinct(), "links"
    )


def _choose_representatives(
    edges: DataFrame, seed: int, edges_per_batch: int
) -> DataFrame:
    def find_local_representatives(batch: pa.Table) -> list[pa.RecordBatch]:
        """Return each node with the minimum hash in its batch-local component and the node that has that hash."""
        nodes = (
            pa.chunked_array(batch["a"].chunks + batch["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        node_indices = nodes.indices.to_numpy()
        hashes = np.empty(len(nodes.dictionary), np.int64)
        hashes[node_indices] = np.concatenate(
            [batch["draw_a"].to_numpy(), batch["draw_b"].to_numpy()]
        )
        hash_order = np.argsort(hashes)
        a, b = np.argsort(hash_order)[node_indices].reshape(2, -1)

        root = np.arange(len(hashes))
        while not np.array_equal(root[a], root[b]):
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
        reps = hash_order[root]
        result = {
            "node": nodes.dictionary.take(hash_order),
            "draw": hashes[reps],
            "leader": nodes.dictionary.take(reps),
        }
        return pa.table(result).to_batches()

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for record_batch in record_batches:
            for start in range(0, record_batch.num_rows, edges_per_batch):
                buffer.append(record_batch.slice(start, edges_per_batch))
                if sum(chunk.num_rows for chunk in buffer) >= edges_per_batch:
                    yield from find_local_representatives(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield from find_local_representatives(pa.Table.from_batches(buffer))

    hashed_df = edges.withColumns(
        {f"draw_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    candidates_df = hashed_df.mapInArrow(
        process_partition, f"node {node_type}, draw bigint, leader {node_type}"
    )
    return candidates_df.groupBy("node").agg(min_by("leader", "draw").alias("leader"))


def _relabel_nodes(
    df: DataFrame, columns: list[str], representatives: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Replace the nodes in ``columns`` with their representatives, avoiding skew on high-degree nodes."""
    result_df = df
    for column in columns:
        mapping_df = representatives.select(
            col("node").alias(column), col("leader").alias("_to")
        )
        result_df = lookup_join(
            result_df,
            mapping_df,
            [column],
            spread_by=df.columns,
            fits=can_broadcast,
            counted_in=df,
        )
        result_df = result_df.withColumn(column, coalesce("_to", column)).select(
            *df.columns
        )
    return result_df
