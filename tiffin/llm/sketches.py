"""Word shingle sets and fast similarity sketches.

Based on Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (FOCS 2017). Each coordinate of two
sketches matches with probability equal to the sets' Jaccard similarity, and the number of matches satisfies
the same Chernoff bounds as with independent MinHashes. However, a sketch of t coordinates costs about
t log t + n hashes for n shingles, rather than t * n.
"""

import numpy as np
import pyarrow as pa

from tiffin.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    splitmix64,
    take_rows,
)
from tiffin.llm.words import NON_WHITESPACE, split_words, hash_words

_EMPTY_BIN = np.iinfo(np.uint64).max
# The round index is stored above this many random bits, so values from earlier rounds are always smaller.
_RANDOM_VALUE_BITS = 44


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as a ragged array of sorted 64-bit hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width`` words
    produces one shingle, and a text with no words produces none.
    """
    words = split_words(texts, NON_WHITESPACE)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short text forms a full shingle without including words from the next text.
    padded = np.insert(
        hash_words(words.distinct)[words.index],
        np.repeat(words.bounds[1:], width - 1),
        0,
    )
    ngram_hashes = np.zeros(len(padded), np.uint64)
    for step in range(min(width, len(padded))):
        ngram_hashes = splitmix64(ngram_hashes[: len(padded) - step] + padded[step:])

    starts = words.bounds[:-1] + (width - 1) * np.arange(len(word_counts))
    lengths = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes_by_text = [
        np.sort(ngram_hashes[start:end])
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
    shingles = np.concatenate([ngram_hashes[:0], *hashes_by_text])
    offsets = lengths_to_offsets(lengths)
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def compute_sketches(
    shingles: np.ndarray, offsets: np.ndarray, bins: int, seed: int = 0
) -> np.ndarray:
    """Compute a sketch with ``bins`` coordinates for each shingle set, one per row.

    In each of the first ``bins`` rounds, every shingle is hashed to a random bin, which keeps its minimum
    value. Each later round assigns all shingles to one bin in turn, so a non-empty set ends up with no
    empty bins. A set is skipped once all its bins are filled, which usually takes one or two rounds.
    """
    sketches = np.full((len(offsets) - 1, bins), _EMPTY_BIN)
    round_keys = splitmix64(
        splitmix64(np.full(2 * bins, seed, np.uint64))
        + np.arange(2 * bins, dtype=np.uint64)
    )
    active_rows = np.flatnonzero(np.diff(offsets))
    for round_index, key in enumerate(round_keys):
        if not len(active_rows):
            break
        shingle_indices, active_offsets = take_rows(offsets, active_rows)
        hashes = splitmix64(shingles[shingle_indices] ^ key)
        random_bin = (
            (hashes >> _RANDOM_VALUE_BITS) * np.uint64(bins) >> 64 - _RANDOM_VALUE_BITS
        ).view(np.int64)
        flat_indices = active_rows[offsets_to_row_indices(active_offsets)] * bins + (
            random_bin if round_index < bins else round_index - bins
        )
        values = hashes & np.uint64((1 << _RANDOM_VALUE_BITS) - 1) | np.uint64(
            round_index << _RANDOM_VALUE_BITS
        )
        np.minimum.at(sketches.reshape(-1), flat_indices, values)
        active_rows = active_rows[sketches[active_rows].max(axis=1) == _EMPTY_BIN]
    return sketches


def compute_band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Compute a 64-bit LSH key per sketch and band. Keys are equal when all coordinates of the same band match."""
    keys = np.tile(splitmix64(np.arange(bands, dtype=np.uint64)), (len(sketches), 1))
    for coordinate in np.hsplit(sketches, sketches.shape[1] // bands):
        keys = splitmix64(keys + coordinate)
    return keys.view(np.int64)
