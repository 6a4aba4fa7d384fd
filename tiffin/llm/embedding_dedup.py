"""Group near-duplicate embeddings using random-hyperplane LSH and sorted-neighbourhood passes.

Based on Charikar, "Similarity estimation techniques from rounding algorithms" (STOC 2002). Each pass sorts
the vectors by a random-hyperplane hash, which tends to place similar vectors close together, and compares
each vector with its neighbours in a fixed-size sliding window. Verified pairs from all passes are merged
into connected components. A pass takes one sort, and its cost does not depend on the number of duplicates.

In dense regions a window covers a smaller neighbourhood, so recall per pass drops. Each pass therefore
estimates, per vector, the probability of missing a match at the threshold. Vectors go through more passes
until that probability is low enough, or until an all-pairs comparison of the remaining vectors is cheaper.

Vectors are quantized to int8 for sorting and carry their angular quantization error. The triangle
inequality then confirms or rejects nearly every pair. The few borderline pairs are verified at full
precision, so quantization does not affect the result.

Sliding windows connect a large group without visiting all of its pairs, so exact link counts are
computed per group afterwards, without materializing the pairs.
"""

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    cos,
    count,
    count_if,
    exists,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log,
    pi,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tiffin.llm.arrays import (
    from_binary,
    find_component_roots,
    to_binary,
    to_lists,
    to_matrix,
)
from tiffin.llm.linking import find_connected_components, with_duplicate_groups
from tiffin.llm.tasks import map_batches, map_groups
from tiffin.llm.vectors import is_finite
from tiffin.operators.frames import union_by_name
from tiffin.operators.joins import lookup_join
from tiffin.sources.scratch import materialize

_HASH_BITS = 62
_SORT_COLUMNS = "pass", "key", "vec_id"
_HASHED_SCHEMA = (
    "vec_id bigint, code binary, error float, pass int, key bigint, waiting boolean"
)
_COMPARED_SCHEMA = f"{_HASHED_SCHEMA}, b bigint, proven boolean, shared int"
# Passes per shuffle. The shuffle holds one copy of the quantized vectors for each pass.
_PASSES_PER_BATCH = 8
_ROWS_PER_MATMUL = 256
# Estimated cost of one pass for one vector, measured in blockwise comparisons.
_COMPARISONS_PER_PASS = 2048
# Safety margin, in radians, for floating-point error when comparing an angle with a limit.
_EPSILON = 1e-6


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    window: int = 128,
    recall: float = 0.99,
    seed: int = 0,
    block_rows: int = 2048,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` per row.

    Vectors are linked if their double-precision cosine similarity is at least ``threshold``. An isolated pair
    at the threshold is found with probability ``recall``, regardless of local density; more similar pairs are
    more likely to be found. ``block_rows`` limits memory per task and does not affect the result.

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or has a null id.
    Rows with the same id form one node, represented by their maximum vector. Other columns are ignored,
    and empty input produces empty output.
    """
    rows = embeddings.select(col("vec_id").cast("bigint"), "embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite(col("embedding"))
        & exists("embedding", lambda x: x != 0)
    )
    vectors = materialize(
        rows.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding")),
        "vectors",
    )

    pairs, unresolved = _run_passes(vectors, threshold, window, recall, seed)
    proven, borderline = (
        pairs.filter(col("proven") == is_proven).select("a", "b")
        for is_proven in (True, False)
    )
    groups = find_connected_components(
        union_by_name(proven, _verify_pairs(borderline, vectors, threshold)), "vec_id"
    )
    if not unresolved.isEmpty():
        missed_links = _find_cross_group_links(
            with_duplicate_groups(unresolved, groups, "vec_id"),
            threshold,
            window,
            block_rows,
        )
        if not missed_links.isEmpty():
            groups = find_connected_components(
                union_by_name(groups.toDF("a", "b").filter("a != b"), missed_links),
                "vec_id",
            )

    members = materialize(
        lookup_join(vectors, groups, ["vec_id"], ["vec_id"], "inner"), "members"
    )
    link_counts = with_duplicate_groups(
        rows.select("vec_id"), _count_links(members, threshold, block_rows), "vec_id"
    )
    return link_counts.select(
        "vec_id", zeroifnull("n_links").alias("n_links"), "component_id", "kept"
    )


def estimate_initial_passes(
    n_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Estimate the passes needed for uniformly distributed vectors, where each hash bit splits the data in half."""
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    same_window_prob = bit_match_prob ** math.log2(max(n_vectors / window, 1))
    return (
        1
        if same_window_prob >= recall
        else math.ceil(math.log(1 - recall) / math.log(1 - same_window_prob))
    )


def _run_passes(
    vectors: DataFrame, threshold: float, window: int, recall: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs from all passes and the vectors that have not reached the target ``recall``.

    A pair meets the target once either endpoint does, so the unresolved vectors only need comparing with each other.
    """
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    unresolved, pairs = vectors.withColumns({"depth": lit(0), "tries": lit(0)}), []
    n_completed, n_planned = 0, estimate_initial_passes(
        vectors.count(), threshold, window, recall
    )
    while n_planned:
        passes = range(n_completed, n_completed := n_completed + n_planned)
        pass_batches = (
            passes[start : start + _PASSES_PER_BATCH]
            for start in range(0, n_planned, _PASSES_PER_BATCH)
        )
        window_pairs = union_by_name(
            *(
                _find_window_pairs(unresolved, batch, threshold, window, seed)
                for batch in pass_batches
            )
        )
        pairs.append(window_pairs.filter(col("proven").isNotNull()))
        totals = {name: col(name) + col(f"more_{name}") for name in ("depth", "tries")}
        with_totals = unresolved.join(
            _aggregate_prefix_depths(window_pairs, n_planned), "vec_id"
        ).withColumns(totals)
        # Hyperplanes that split a dense region quickly also split its pairs, so a single pass's depth would overestimate recall.
        miss_prob = F.pow(
            1 - F.pow(lit(bit_match_prob), col("depth") / n_completed), col("tries")
        ).alias("miss")
        unresolved = materialize(
            with_totals.select(*vectors.columns, *totals, miss_prob).filter(
                col("miss") > 1 - recall
            ),
            "crowded",
        )
        n_planned = min(
            _estimate_extra_passes(unresolved, n_completed, recall), _PASSES_PER_BATCH
        )
    return union_by_name(*pairs), unresolved.select(*vectors.columns)


def _aggregate_prefix_depths(window_pairs: DataFrame, n_passes: int) -> DataFrame:
    """Sum each vector's prefix depths and count the passes in which the depth fits within the hash length.

    The depth is the number of leading hash bits a match must share to be guaranteed a comparison: one more than
    the longest prefix shared with the rows a full window before and after. A vector with neither row has been
    compared with all others and is dropped.
    """
    endpoints = window_pairs.filter(col("shared").isNotNull()).withColumn(
        "vec_id", explode(array("a", "b"))
    )
    by_pass = endpoints.groupBy("vec_id", "pass").agg(
        (F.max("shared") + 1).alias("depth")
    )
    totals = F.sum("depth").alias("more_depth"), count_if(
        col("depth") <= _HASH_BITS
    ).alias("more_tries")
    return (
        by_pass.groupBy("vec_id")
        .agg(*totals, count("*").alias("n_passes"))
        .filter(col("n_passes") == n_passes)
    )


def _estimate_extra_passes(
    unresolved: DataFrame, n_completed: int, recall: float
) -> int:
    """Estimate how many extra passes save the most work over an all-pairs comparison of the unresolved vectors."""
    passes_needed = greatest(
        ceil(n_completed * (math.log(1 - recall) / log("miss") - 1)), lit(1)
    ).alias("wanted")
    is_cheaper = col("wanted") * _COMPARISONS_PER_PASS < unresolved.count()
    counts = (
        unresolved.filter("miss < 1")
        .select(passes_needed)
        .filter(is_cheaper)
        .groupBy("wanted")
        .count()
        .collect()
    )
    passes, n_resolved = np.array([(0, 0), *sorted(counts)]).T
    return int(passes[np.argmax(n_resolved.cumsum() - passes * _COMPARISONS_PER_PASS)])


@lru_cache(maxsize=2 * _PASSES_PER_BATCH)
def _generate_hyperplanes(seed: int, number: int, dimensions: int) -> np.ndarray:
    """Sample the hyperplanes for pass ``number`` one dimension at a time, so padding does not change a vector's hash."""
    return np.random.default_rng([seed, number]).standard_normal(
        (dimensions, _HASH_BITS)
    )


def _rescale_vectors(
    vectors: pa.Array, width: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms scaled by a power of two, which is exact and keeps squares in float range."""
    matrix = to_matrix(vectors, np.float64, width)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _quantize_vectors(
    matrix: np.ndarray, norms: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Return the int8-quantized vectors as ``code`` and their angular quantization error as ``error``."""
    codes = np.rint(matrix * (127 / np.abs(matrix).max(axis=1, keepdims=True)))
    chord = np.linalg.norm(
        codes / np.linalg.norm(codes, axis=1, keepdims=True) - matrix / norms[:, None],
        axis=1,
    )
    return {
        "code": to_binary(
            codes.astype(np.int8).ravel(), np.arange(len(codes) + 1) * codes.shape[1]
        ),
        "error": (2 * np.arcsin(chord / 2)).astype(np.float32),
    }


def _find_window_pairs(
    vectors: DataFrame, passes: Sequence[int], threshold: float, window: int, seed: int
) -> DataFrame:
    """Find pairs that connect each vector to the proven or borderline matches among its ``window`` predecessors.

    Windows can cross partition boundaries, so each partition also emits its first and last rows. This small
    set of boundary rows is sorted and compared again.

    Each window's endpoints are also emitted as a pair, with a null ``proven`` and their common hash prefix
    length in ``shared``.
    """

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, norms = _rescale_vectors(batch["embedding"])
            quantized = {"vec_id": batch["vec_id"], **_quantize_vectors(matrix, norms)}
            for pass_id in passes:
                key = (
                    matrix @ _generate_hyperplanes(seed, pass_id, matrix.shape[1]) > 0
                ) @ (1 << np.arange(_HASH_BITS))
                pass_columns = {
                    "pass": np.full(len(key), pass_id, np.int32),
                    "key": key,
                    "waiting": np.ones(len(key), bool),
                }
                yield pa.record_batch(quantized | pass_columns)

    def scan_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield pairs, with the other vector's id in ``b``, and boundary rows, with a null ``b``."""
        tail, n_seen = None, 0
        for batch in batches:
            rows = batch if tail is None else pa.concat_batches([tail, batch])
            later, earlier, proven = _find_similar_neighbours(
                rows, rows.num_rows - batch.num_rows, threshold, window
            )
            yield _build_pair_batch(
                rows, later, earlier, pa.array(proven), pa.nulls(len(later), pa.int32())
            )
            later, prefix_lengths = _shared_prefix_lengths(rows, window)
            yield _build_pair_batch(
                rows,
                later,
                later - window,
                pa.nulls(len(later), pa.bool_()),
                pa.array(prefix_lengths, pa.int32()),
            )
            yield _build_carryover_batch(batch[: max(window - n_seen, 0)], waiting=True)
            tail = rows[-window:]
            n_seen = n_seen + batch.num_rows
        if n_seen > window:
            yield _build_carryover_batch(tail[-(n_seen - window) :], waiting=False)

    hashed = (
        map_batches(vectors, hash_vectors, _HASHED_SCHEMA)
        .repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    scanned = materialize(
        map_batches(hashed, scan_windows, _COMPARED_SCHEMA), "windows"
    )
    boundary_rows = scanned.filter(col("b").isNull()).drop("b", "proven", "shared")
    combined = scanned.unionByName(
        map_batches(
            boundary_rows.repartition("pass").sortWithinPartitions(*_SORT_COLUMNS),
            scan_windows,
            _COMPARED_SCHEMA,
        )
    )
    return materialize(
        combined.select(
            col("vec_id").alias("a"), "b", "proven", "pass", "shared"
        ).dropna(subset="b"),
        "pairs",
    )


def _build_pair_batch(
    rows: pa.RecordBatch,
    later: np.ndarray,
    earlier: np.ndarray,
    proven: pa.Array,
    prefix_lengths: pa.Array,
) -> pa.RecordBatch:
    for name in ("code", "error", "key"):
        rows = rows.set_column(
            rows.schema.get_field_index(name),
            name,
            pa.nulls(rows.num_rows, rows[name].type),
        )
    paired = rows.take(later).append_column("b", rows["vec_id"].take(earlier))
    return paired.append_column("proven", proven).append_column(
        "shared", prefix_lengths
    )


def _build_carryover_batch(rows: pa.RecordBatch, waiting: bool) -> pa.RecordBatch:
    flagged = rows.drop_columns("waiting").append_column(
        "waiting", pa.repeat(waiting, rows.num_rows)
    )
    unpaired = flagged.append_column("b", pa.nulls(rows.num_rows, pa.int64()))
    unpaired = unpaired.append_column("proven", pa.nulls(rows.num_rows, pa.bool_()))
    return unpaired.append_column("shared", pa.nulls(rows.num_rows, pa.int32()))


def _shared_prefix_lengths(
    rows: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``waiting`` rows with a full window, and the hash prefix length each shares with its start."""
    pass_ids = rows["pass"].to_numpy()
    keys = rows["key"].to_numpy()
    waiting = np.asarray(rows["waiting"])
    later = window + np.flatnonzero(
        (pass_ids[window:] == pass_ids[:-window]) & waiting[window:]
    )
    bit_length = np.searchsorted(
        1 << np.arange(_HASH_BITS), keys[later] ^ keys[later - window], side="right"
    )
    return later, _HASH_BITS - bit_length


def _find_similar_neighbours(
    rows: pa.RecordBatch, first_row: int, threshold: float, window: int
) -> tuple[np.ndarray, ...]:
    """Return candidate pairs in the windows of ``waiting`` rows from ``first_row`` on, and whether each is proven.

    Proven pairs are reduced to a spanning forest. Borderline pairs that the forest already connects are dropped.
    """
    matrix, norms = _rescale_vectors(to_lists(*from_binary(rows["code"], np.int8)))
    unit_vectors = matrix / norms[:, None]
    error = rows["error"].to_numpy().astype(np.float64)
    max_angle = math.acos(threshold)
    min_cosine = math.cos(min(max_angle + 2 * error.max(), math.pi)) - _EPSILON
    pass_ids = rows["pass"].to_numpy()
    waiting = np.asarray(rows["waiting"])
    proven = [np.empty((2, 0), np.int64)]
    borderline = [np.empty((2, 0), np.int64)]
    for start in range(first_row, rows.num_rows, _ROWS_PER_MATMUL):
        queries = slice(start, start + _ROWS_PER_MATMUL)
        neighbours = slice(max(start - window, 0), start + _ROWS_PER_MATMUL)
        cosines = unit_vectors[queries] @ unit_vectors[neighbours].T
        candidates = np.nonzero(cosines >= min_cosine)
        later, earlier = pairs = np.stack(candidates) + [
            [queries.start],
            [neighbours.start],
        ]
        in_window = (
            (earlier < later)
            & (later - earlier <= window)
            & (pass_ids[later] == pass_ids[earlier])
            & waiting[later]
        )
        pairs = pairs[:, in_window]
        excess_angle = np.arccos(cosines[candidates][in_window].clip(-1, 1)) - max_angle
        error_bound = error[pairs].sum(axis=0) + _EPSILON
        proven.append(pairs[:, excess_angle < -error_bound])
        borderline.append(pairs[:, np.abs(excess_angle) <= error_bound])
    roots = find_component_roots(rows.num_rows, *np.hstack(proven))
    borderline = np.hstack(borderline)
    non_roots = np.flatnonzero(roots != np.arange(rows.num_rows))
    later, earlier = np.hstack(
        [[non_roots, roots[non_roots]], borderline[:, np.not_equal(*roots[borderline])]]
    )
    return later, earlier, np.arange(len(later)) < len(non_roots)


def _verify_pairs(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs whose full-precision cosine similarity meets the threshold."""

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, norms = _rescale_vectors(batch["both"].flatten())
            cosines = (matrix[::2] * matrix[1::2]).sum(axis=1) / (
                norms[::2] * norms[1::2]
            )
            yield batch.drop_columns("both").filter(cosines >= threshold)

    distinct_pairs = pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    endpoints = materialize(
        distinct_pairs.withColumn("vec_id", explode(array("a", "b"))), "ends"
    )
    endpoint_vectors = lookup_join(vectors, endpoints, ["vec_id"], ["vec_id"], "inner")
    pair_vectors = endpoint_vectors.groupBy("a", "b").agg(
        collect_list("embedding").alias("both")
    )
    return materialize(
        map_batches(pair_vectors, filter_similar, "a bigint, b bigint"), "verified"
    )


def _find_cross_group_links(
    unresolved: DataFrame, threshold: float, window: int, block_rows: int
) -> DataFrame:
    """Compare the unresolved vectors blockwise and return links connecting groups that contain matching vectors.

    A group larger than ``window`` gets dedicated blocks, which need not be compared with each other.
    Smaller groups share blocks.
    """
    large_groups = materialize(
        unresolved.groupBy("component_id").count().filter(col("count") > window),
        "large",
    )
    with_sizes = lookup_join(unresolved, large_groups, ["component_id"], ["vec_id"])
    n_blocks = ceil(
        coalesce("count", lit(with_sizes.filter(isnull("count")).count())) / block_rows
    )
    owner = when(col("count").isNotNull(), col("component_id"))
    block = concat_ws("/", owner, pmod(xxhash64("vec_id"), n_blocks))
    blocked = materialize(
        with_sizes.select(
            "component_id", "embedding", owner.alias("owner"), block.alias("block")
        ),
        "blocks",
    )

    def link_components(tile: pa.Table) -> pa.Table:
        matrix, norms = _rescale_vectors(tile["embedding"])
        component_ids, component_index = np.unique(
            tile["component_id"].to_numpy(), return_inverse=True
        )
        low, high = (
            np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
            for side in ("low", "high")
        )
        a, b = np.nonzero(
            matrix[low] @ matrix[high].T / np.outer(norms[low], norms[high])
            >= threshold
        )
        roots = component_ids[
            find_component_roots(
                len(component_ids), component_index[low[a]], component_index[high[b]]
            )
        ]
        return pa.table({"a": component_ids, "b": roots}).filter(component_ids != roots)

    block_pairs = _find_candidate_block_pairs(blocked, threshold)
    tile_blocks = block_pairs.withColumn(
        "block", explode(array_distinct(array("low", "high")))
    )
    tiles = lookup_join(
        blocked, materialize(tile_blocks, "meetings"), ["block"], ["embedding"], "inner"
    )
    return materialize(
        map_groups(tiles, ["low", "high"], link_components, "a bigint, b bigint"),
        "missed",
    )


def _find_candidate_block_pairs(blocked: DataFrame, threshold: float) -> DataFrame:
    """Return ``low``/``high`` block pairs, pruning those within one group or ruled out by the triangle inequality."""

    def compute_bounding_ball(block: pa.Table) -> pa.Table:
        matrix, norms = _rescale_vectors(block["embedding"])
        unit_vectors = matrix / norms[:, None]
        radius = np.arccos((unit_vectors @ unit_vectors[0]).clip(-1, 1)).max()
        ball = block.select(["block", "owner"])[:1].append_column(
            "centre", pa.array([unit_vectors[0].tolist()])
        )
        return ball.append_column("radius", pa.array([radius]))

    schema = "block string, owner bigint, centre array<double>, radius double"
    bounding_balls = materialize(
        map_groups(blocked, ["block"], compute_bounding_ball, schema), "balls"
    )
    block_pairs = bounding_balls.select(struct("*").alias("low")).crossJoin(
        bounding_balls.select(struct("*").alias("high"))
    )
    products = zip_with("low.centre", "high.centre", lambda x, y: zeroifnull(x * y))
    max_angle = col("low.radius") + col("high.radius") + math.acos(threshold)
    may_match = (
        aggregate(products, lit(0.0), lambda acc, x: acc + x)
        >= cos(least(max_angle, pi())) - _EPSILON
    )
    unlinked = block_pairs.filter(
        "low.block <= high.block AND (low.owner = high.owner) IS NOT TRUE"
    )
    return unlinked.filter(may_match).select(
        col("low.block").alias("low"), col("high.block").alias("high")
    )


def _count_links(members: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Return each member's ``component_id`` and ``n_links``, the number of other group members it matches.

    Core members lie within half the threshold angle of their group's centroid. By the triangle inequality
    they are all linked to each other, regardless of the core's size. Only non-core members need a blockwise
    comparison with the rest of the group.
    """
    members = materialize(_with_core_flag(members, threshold), "cores")
    sizes = members.groupBy("component_id").agg(
        count_if("core").alias("n_core"), count("*").alias("n_all")
    )
    with_sizes = lookup_join(
        members, materialize(sizes, "sizes"), ["component_id"], ["vec_id"]
    )
    core_counts = with_sizes.filter("core").select(
        "vec_id", "component_id", (col("n_core") - 1).alias("n_links")
    )

    # Non-core blocks are numbered first and pair with every block in their group. Core blocks pair only with non-core blocks.
    n_non_core_blocks = ceil((col("n_all") - col("n_core")) / block_rows)
    n_core_blocks = ceil(col("n_core") / block_rows)
    id_hash = xxhash64("vec_id")
    block = when(
        col("core"), n_non_core_blocks + pmod(id_hash, n_core_blocks)
    ).otherwise(pmod(id_hash, n_non_core_blocks))
    n_partners = when(col("core"), n_non_core_blocks).otherwise(
        n_non_core_blocks + n_core_blocks
    )
    tiles = (
        with_sizes.filter(n_non_core_blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("vec_id", "component_id", "embedding", "block", "low", "high")
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        (matrix, norms), counts = _rescale_vectors(tile["embedding"]), np.zeros(
            tile.num_rows, np.int64
        )
        low, high = (
            np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
            for side in ("low", "high")
        )
        adjacency = (
            matrix[low] @ matrix[high].T / np.outer(norms[low], norms[high])
            >= threshold
        )
        if np.array_equal(low, high):
            adjacency = np.triu(adjacency, 1)
        counts[low] += adjacency.sum(axis=1)
        counts[high] += adjacency.sum(axis=0)
        return tile.select(["vec_id", "component_id"]).append_column(
            "n_links", [counts]
        )

    tile_counts = map_groups(
        tiles,
        ["component_id", "low", "high"],
        count_tile_links,
        core_counts.schema.toDDL(),
    )
    totals = (
        union_by_name(core_counts, tile_counts)
        .groupBy("vec_id", "component_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    return materialize(totals, "degrees")


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    max_abs = array_max(transform("embedding", lambda x: F.abs(x)))
    group_centroids = (
        members.select("component_id", "embedding", max_abs.alias("largest"))
        .select("component_id", "largest", posexplode("embedding"))
        .groupBy("component_id", "pos")
        .agg(avg(col("col") / col("largest")).alias("mean"))
        .groupBy("component_id")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre"))
    )
    min_cosine = math.cos(max(math.acos(threshold) / 2 - _EPSILON, 0))

    def flag_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centroids, centroid_norms = _rescale_vectors(batch["centre"])
            matrix, norms = _rescale_vectors(batch["embedding"], centroids.shape[1])
            is_core = (
                (matrix * centroids).sum(axis=1) > min_cosine * norms * centroid_norms
            ) & (min_cosine < 1)
            yield batch.drop_columns("centre").append_column("core", pa.array(is_core))

    with_centroids = lookup_join(
        members, materialize(group_centroids, "centres"), ["component_id"], ["vec_id"]
    )
    return map_batches(
        with_centroids,
        flag_core_members,
        f"{with_centroids.drop('centre').schema.toDDL()}, core boolean",
    )
