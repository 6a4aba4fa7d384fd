"""Tokenize batches of text into dictionary-encoded words, so downstream work runs once per distinct word."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiffin.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    offsets_to_row_indices,
    reduce_rows,
    splitmix64,
    take_rows,
    to_binary,
)

# Lookup tables for ``bytes.translate`` that flag word bytes. Non-ASCII bytes always count as word bytes.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_ALPHABETIC = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text i are ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, word_byte_table: bytes) -> TokenizedTexts:
    """Split texts into maximal runs of word bytes, lowercasing ASCII letters. Null texts yield no words."""
    data, offsets = from_binary(pc.ascii_lower(texts))
    is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    separators_and_words = to_binary(
        data, np.concatenate([[0], np.column_stack([starts, ends]).ravel()])
    )
    encoded = separators_and_words.take(
        np.arange(1, len(separators_and_words), 2)
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.intp)
    return TokenizedTexts(
        encoded.dictionary.cast(pa.string()), word_ids, np.searchsorted(starts, offsets)
    )


def concat_tokenized_texts(batches: Sequence[TokenizedTexts]) -> TokenizedTexts:
    """Concatenate tokenized batches and merge their vocabularies, as if they had been tokenized together."""
    encoded = (
        pa.chunked_array([batch.distinct for batch in batches], pa.string())
        .combine_chunks()
        .dictionary_encode()
    )
    id_maps = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([len(batch.distinct) for batch in batches]),
    )
    word_ids = np.concatenate(
        [
            np.empty(0, np.int32),
            *(id_map[batch.index] for id_map, batch in zip(id_maps, batches)),
        ]
    )
    return TokenizedTexts(
        encoded.dictionary,
        word_ids,
        lengths_to_offsets(
            [count for batch in batches for count in np.diff(batch.bounds)]
        ),
    )


def split_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercased runs of Unicode letters, including their combining marks."""
    coarse_tokens = split_words(texts, _ALPHABETIC)
    cleaned_vocab = pc.replace_substring_regex(
        pc.utf8_lower(coarse_tokens.distinct), r"^\PL+|[^\pL\pM]\PL*", " "
    )
    subtokens = split_words(cleaned_vocab, NON_WHITESPACE)
    positions, offsets = take_rows(subtokens.bounds, coarse_tokens.index)
    return TokenizedTexts(
        subtokens.distinct, subtokens.index[positions], offsets[coarse_tokens.bounds]
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    data, offsets = from_binary(words)
    byte_positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return splitmix64(
        reduce_rows(
            np.add, splitmix64((byte_positions << 8 | data).view(np.uint64)), offsets
        )
    )


def iter_char_ngrams(
    words: pa.Array, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(n, word_indices, hashes)`` for the character n-grams of each length from 1 to ``max_n``.

    Words are padded with a space on each side to distinguish prefixes and suffixes from interior n-grams.
    """
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    code_points = np.frombuffer(
        from_binary(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_indices = offsets_to_row_indices(
        lengths_to_offsets(np.asarray(pc.utf8_length(padded)))
    )
    hashes = np.zeros(len(code_points), np.uint64)
    for n in range(1, max_n + 1):
        count = max(len(code_points) - n + 1, 0)
        hashes = splitmix64(hashes[:count] + code_points[n - 1 :])
        is_within_word = word_indices[:count] == word_indices[n - 1 :]
        if n == 1:
            is_within_word &= code_points != ord(" ")
        yield n, word_indices[:count][is_within_word], hashes[is_within_word]
