"""A result cache keyed by short byte strings, with vectorized lookups over whole columns."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tiffin.llm.arrays import from_binary, splitmix64

# Total key size, in bytes, at which every slot would be occupied.
_FULL_BYTES = 32 * 1024**2
_MAX_PROBES = 8
# Small enough for a batch of keys to fit in the CPU cache.
_LOOKUP_BATCH_SIZE = 1 << 15


class FragmentCache:
    """A hash table for fragments of ``min_length`` to ``width - 1`` bytes, where ``width`` is 16, 32 or 64.

    Keys hold the full fragment and its length, so there are no false positives. Lookup cost does not
    depend on the number of cached fragments.
    """

    def __init__(self, min_length: int, width: int):
        self._shortest, self._width = min_length, width
        self._masks = (np.tri(width + 1, width, -1, np.uint8) * np.uint8(255)).view(
            np.uint64
        )
        self._factors = splitmix64(np.arange(width // 8, dtype=np.uint64)) | np.uint64(
            1
        )
        self._clear()

    def __len__(self) -> int:
        return len(self._keys) - 1

    @property
    def key_bytes(self) -> int:
        return self._keys.nbytes

    def results(
        self, fragments: pa.Array, compute: Callable[[pa.Array], pa.Array], room: int
    ) -> pa.Array:
        """Return a result per fragment, computing each distinct miss once and caching up to ``room`` bytes of new keys."""
        rows = self._find(fragments)
        accessed = np.zeros(len(self._uses), bool)
        accessed[rows] = True
        self._uses += accessed
        misses = np.flatnonzero(rows == 0)
        encoded = fragments.take(misses).dictionary_encode()
        computed = compute(encoded.dictionary)
        rows[misses] = encoded.indices.to_numpy() + len(self._results)
        results = pa.concat_arrays([self._results, computed]).take(rows)
        if room >= self._width:
            self._add(encoded.dictionary, computed, room // self._width)
        return results

    def forget_rarer_half(self) -> None:
        """Evict the half of the entries used by the fewest calls since the last eviction, oldest first on ties."""
        retained_rows = np.argsort(self._uses[1:], kind="stable")[len(self) // 2 :] + 1
        keys = self._keys.take(retained_rows, axis=0)
        results = self._results.take(retained_rows)
        self._clear()
        self._store(keys, results)

    def _clear(self) -> None:
        # Each slot holds a row index into the keys, results and use counts. Row 0 is the empty sentinel.
        self._slots = np.zeros(_FULL_BYTES // self._width, np.int32)
        self._keys = np.zeros((1, self._width // 8), np.uint64)
        self._results = pa.array([b""], pa.binary())
        self._uses = np.zeros(1, np.int32)

    def _find(self, fragments: pa.Array) -> np.ndarray:
        windows, starts, lengths = self._layout(fragments)
        rows = np.empty(len(fragments), np.int32)
        for batch_start in range(0, len(rows), _LOOKUP_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _LOOKUP_BATCH_SIZE)
            keys = self._keys_of(windows, starts[batch], lengths[batch])
            rows[batch] = self._probe(keys, self._first_slots(keys))
        return rows

    def _probe(
        self, keys: np.ndarray, slots: np.ndarray, attempt: int = 1
    ) -> np.ndarray:
        rows = self._slots.take(slots, mode="wrap")
        mismatches = self._keys.take(rows, axis=0, mode="wrap") != keys
        collisions = np.flatnonzero(
            (mismatches.view(f"u{keys.shape[1]}").ravel() != 0) & (rows != 0)
        )
        if len(collisions) and attempt < _MAX_PROBES:
            rows[collisions] = self._probe(
                keys.take(collisions, axis=0), slots[collisions] + attempt, attempt + 1
            )
        else:
            rows[collisions] = 0
        return rows

    def _add(self, fragments: pa.Array, results: pa.Array, limit: int) -> None:
        windows, starts, lengths = self._layout(fragments)
        cacheable = np.flatnonzero(
            (self._shortest <= lengths) & (lengths < self._width)
        )[:limit]
        if len(cacheable):
            self._store(
                self._keys_of(windows, starts[cacheable], lengths[cacheable]),
                results.take(cacheable),
            )

    def _store(self, keys: np.ndarray, results: pa.Array) -> None:
        rows = np.arange(len(keys), dtype=np.int32) + len(self._keys)
        slots = self._first_slots(keys)
        self._keys = np.concatenate([self._keys, keys])
        self._results = pa.concat_arrays([self._results, results])
        self._uses = np.pad(self._uses, (0, len(keys)))
        # A fragment with no free slot within the probe limit is recomputed on its next lookup.
        for attempt in range(1, _MAX_PROBES + 1):
            slots %= len(self._slots)
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = rows[is_free]
            collided = self._slots[slots] != rows
            rows = rows[collided]
            slots = slots[collided] + attempt

    def _layout(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a ``width``-byte sliding window view of the column's data, and each fragment's offset and length."""
        data, offsets = from_binary(fragments)
        padded = np.concatenate([data, np.zeros(self._width, np.uint8)])
        return (
            np.ndarray(len(data) + 1, f"V{self._width}", padded, strides=1),
            offsets[:-1],
            np.diff(offsets),
        )

    def _keys_of(
        self, windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Build a fixed-width key per fragment. Oversized fragments get a length that matches no stored key."""
        lengths = np.minimum(lengths, self._width)
        keys = windows[starts].view(np.uint64).reshape(len(starts), -1)
        keys &= self._masks.take(lengths, axis=0, mode="wrap")
        keys.view(np.uint8)[:, -1] = lengths
        return keys

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = sum(column * factor for column, factor in zip(keys.T, self._factors))
        return (hashes >> 65 - len(self._slots).bit_length()).view(np.int64)
