"""Tests for vectorized word splitting and tokenization, checked against regexes and the tokenizers library."""

import json
import re
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tiffin.llm import fragment_cache, tokenizing
from tiffin.llm.arrays import iter_chunk_slices
from tiffin.llm.fragment_cache import FragmentCache
from tiffin.llm.words import (
    ALPHANUMERIC,
    NON_WHITESPACE,
    iter_char_ngrams,
    split_letter_words,
    split_words,
    hash_words,
)

_SEPARATOR_CHARS = " \n\r\t\x0b\x1c\x85\xa0\u2003\u3000\0\x7f"
_TEXT_FRAGMENTS = [
    *_SEPARATOR_CHARS,
    *"aZé\u0301ßЖ漢7.,'-@[`{“🙂",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
columns = st.lists(
    st.none() | st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join),
    max_size=6,
)
hypothesis_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def as_lists(words):
    return [
        words.distinct.take(indices).to_pylist()
        for indices in np.split(words.index, words.bounds[1:])[:-1]
    ]


@hypothesis_settings
@given(columns)
def test_word_splitting_matches_regex(texts):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    lowercased = [(text or "").encode().lower().decode() for text in texts]
    for word_bytes, pattern in (
        (NON_WHITESPACE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        assert as_lists(split_words(column, word_bytes)) == [
            re.findall(pattern, text) for text in lowercased
        ]
    assert as_lists(split_letter_words(column)) == [
        regex.findall(r"\pL[\pL\pM]*", text.lower()) for text in lowercased
    ]


def test_distinct_words_and_ngrams_have_distinct_hashes():
    words = ["ab", "ba", "a", "a\0", "aab", "é漢"]
    assert len(set(hash_words(pa.array(words)))) == len(words)
    for length, word_indices, hashes in iter_char_ngrams(pa.array(words), 4):
        ngrams = [
            (n, f" {w} "[i : i + length])
            for n, w in enumerate(words)
            for i in range(len(w) + 3 - length)
        ]
        expected_indices, ngrams = zip(*(ngram for ngram in ngrams if ngram[1] != " "))
        assert list(word_indices) == list(expected_indices)
        assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_chunks_cover_column_without_splitting_long_texts():
    texts = pa.array(["x" * 10, None, "x" * 500, *["x" * 10] * 30])
    chunks = [texts[chunk_slice] for chunk_slice in iter_chunk_slices(texts, 100)]
    assert pa.concat_arrays(chunks) == texts and max(map(len, chunks)) <= 10
    assert not list(iter_chunk_slices(texts[:0]))


@cache
def both_tokenizers(name, add_prefix_space):
    definition = json.loads(Path(tokenizing.resolve_tokenizer_path(name)).read_text())
    if add_prefix_space:
        definition["pre_tokenizer"]["add_prefix_space"] = True
    reference = Tokenizer.from_str(json.dumps(definition))
    reference.encode_special_tokens = True
    return tokenizing.Encoder(json.dumps(definition)), reference


@pytest.mark.parametrize(
    "kind",
    [
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
@hypothesis_settings
@given(columns)
def test_fragment_encoding_matches_full_text_encoding(kind, texts):
    encoder, reference = both_tokenizers(*kind)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=1)
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:])[:-1]
    ] == expected


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 0)
    encoder, reference = both_tokenizers("byte_bpe_50k.json", False)
    for text in ("never seen before", "seen before, never again"):
        assert encoder.encode(pa.array([text]), 0)[0].tolist() == [
            *reference.encode(text).ids,
            0,
        ]


def make_spy_encoder(*method_names):
    """Return a new encoder and a list that records every fragment passed to the named methods."""
    encoder = tokenizing.Encoder(
        Path(tokenizing.resolve_tokenizer_path("byte_bpe_50k.json")).read_text()
    )
    recorded = []

    def spy_on(method):
        return lambda fragments: recorded.extend(
            fragments.cast(pa.string()).to_pylist()
        ) or method(fragments)

    for name in method_names:
        setattr(encoder, name, spy_on(getattr(encoder, name)))
    return encoder, recorded


def assert_matches_reference_ids(encoder, text):
    _, reference = both_tokenizers("byte_bpe_50k.json", False)
    assert encoder.encode(pa.array([text]), 0)[0].tolist() == [
        *reference.encode(text, add_special_tokens=False).ids,
        0,
    ]


def test_single_words_skip_pre_tokenization():
    encoder, recorded = make_spy_encoder("_ask_library")
    assert_matches_reference_ids(encoder, "Plain words größer, слово 42")
    assert recorded == [",", " 42"]


def test_new_word_reuses_cached_fragments():
    encoder, recorded = make_spy_encoder("_ask_library", "_ask_model")
    assert_matches_reference_ids(encoder, " Fußball Maßband")
    recorded.clear()
    assert_matches_reference_ids(encoder, " Fußband")
    assert recorded == []


def test_merges_apply_across_out_of_vocabulary_bytes():
    definition = json.loads(
        Path(tokenizing.resolve_tokenizer_path("byte_bpe_50k.json")).read_text()
    )
    definition["added_tokens"] = []
    definition["model"] |= {
        "vocab": {"a": 0, "b": 1, "ab": 2, "\xff": 3},
        "merges": [["a", "b"]],
    }
    ids, _ = tokenizing.Encoder(json.dumps(definition)).encode(pa.array(["aéb"]), 0)
    assert (
        ids[:-1].tolist()
        == Tokenizer.from_str(json.dumps(definition)).encode("aéb").ids
        == [2]
    )


def test_all_one_and_two_byte_characters_match_reference_tokenizer():
    encoder, _ = both_tokenizers("byte_bpe_50k.json", False)
    assert_matches_reference_ids(
        encoder,
        "".join(f" {c} a{c}s é{c}é {c}'s'{c}\n{c}{c}" for c in map(chr, range(0x801))),
    )


@pytest.mark.parametrize("stem", ["", "x" * 20])
def test_full_cache_admits_new_words_and_retains_common_words(monkeypatch, stem):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 16 * 1024)
    encoder, recorded = make_spy_encoder("_ask_library", "_ask_model")
    # Synthetic words: the rare ones fill the cache before the new ones first appear.
    common_words, rare_words, new_words = (
        [f" {stem}{''.join(word)}" for word in product(letters, repeat=3)]
        for letters in ("ab", "cdefghijklmno", "pqr")
    )
    for batch_index in range(20):
        assert_matches_reference_ids(
            encoder, "".join(common_words + rare_words[batch_index::20])
        )
    for _ in range(40):
        assert_matches_reference_ids(encoder, "".join(common_words + new_words))
    assert [recorded.count(word) for word in common_words] == [1] * len(common_words)
    assert (
        encoder._short.key_bytes + encoder._long.key_bytes
        <= tokenizing.REMEMBERED_BYTES
    )

    recorded.clear()
    assert_matches_reference_ids(encoder, "".join(common_words + new_words))
    assert recorded == []


@pytest.mark.parametrize("width", [16, 32, 64])
@pytest.mark.parametrize("slots", [16, 4096])
def test_cache_distinguishes_fragments_differing_only_in_suffix(
    monkeypatch, width, slots
):
    monkeypatch.setattr(fragment_cache, "_FULL_BYTES", slots * width)
    result_cache = FragmentCache(1, width)
    fragments = [
        bytes(length) + suffix
        for length in range(width + 2)
        for suffix in (b"", b"a", bytes([width]))
    ]

    def add_brackets(batch):
        return pa.array(
            [b"<%b>" % fragment for fragment in batch.to_pylist()], pa.binary()
        )

    for stride in (1, 1, 2, 3, 1, 1):
        column = pa.array(fragments[::stride] * 2)
        assert result_cache.results(
            column, add_brackets, room=1024**2
        ) == add_brackets(column)
        if stride > 1:
            result_cache.forget_rarer_half()
