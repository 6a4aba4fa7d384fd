"""NumPy views of Arrow columns, and arithmetic on ragged arrays, for use inside tasks.

A ragged array is a flat array of values with ``bounds``: row i is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in portions of about this size, which bounds the memory of a task.
CHUNK_BYTES = 4 * 1024**2


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of every value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def take_rows(bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values of some rows lie, one row after the other, and their new bounds."""
    starts = bounds[rows]
    lengths = bounds[1:][rows] - starts
    taken = lengths_to_offsets(lengths)
    places = np.repeat(starts - taken[:-1], lengths)
    places += np.arange(len(places))
    return places, taken


def reduce_rows(
    operation: np.ufunc, values: np.ndarray, bounds: np.ndarray, dtype=None
) -> np.ndarray:
    """Fold each row with an operation such as ``np.add``; an empty row gives 0."""
    result = np.zeros(len(bounds) - 1, dtype or values.dtype)
    filled = np.flatnonzero(bounds[1:] > bounds[:-1])
    result[filled] = operation.reduceat(values, bounds[filled], dtype=dtype)
    return result


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit integers: the SplitMix64 finaliser."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column as a ragged array of fixed-width numbers; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A ragged array as a binary column."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dtype, width: int = 1) -> np.ndarray:
    """A column of lists without nulls as a matrix at least ``width`` wide; short rows are padded with zeros."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix


def iter_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a column into runs of whole texts, of even size and not much over ``limit`` bytes."""
    ends = np.cumsum(
        np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64) + 1
    )
    if len(ends):
        count = -(-ends[-1] // limit)
        cuts = np.searchsorted(
            ends, np.arange(count + 1) * ends[-1] // count, side="right"
        )
        yield from (
            slice(first, last) for first, last in pairwise(np.unique(cuts).tolist())
        )


def find_component_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the least node that the links from ``a`` to ``b`` connect it with."""
    root = np.arange(count)
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root
