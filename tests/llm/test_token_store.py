"""Tests for the token store: lossless round trips, compression and corruption detection."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_df, reference_token_ids
from tests.support import sort_tuples, tuples
from tiffin.llm import queries
from tiffin.llm.range_coder import (
    MAX_VOCABULARY_SIZE,
    CorruptBlock,
    decode_block,
    encode_block,
)
from tiffin.llm.token_store import read_manifest, read_tokens, write_tokens
from tiffin.llm.tokenizing import resolve_tokenizer_path

BYTE_BPE_FILE = "byte_bpe_50k.json"


@pytest.mark.parametrize("count", [0, 1, 2, 999, 1001, 30_000])
@pytest.mark.parametrize("vocabulary_size", [1, 3, 50_257, MAX_VOCABULARY_SIZE])
def test_block_round_trip(count, vocabulary_size):
    rng = np.random.default_rng(count)
    ids = np.where(
        rng.random(count) < 0.5,
        vocabulary_size - 1,
        rng.integers(vocabulary_size, size=count),
    )
    assert np.array_equal(decode_block(encode_block(ids, vocabulary_size)), ids)


@pytest.mark.parametrize(
    "count, checksum",
    [(0, 3608097667), (1, 3935036864), (129, 747453126), (30_001, 2564625573)],
)
def test_block_encoding_is_backward_compatible(count, checksum):
    ids = np.arange(count) ** 2 // 97 % 300 * 167
    block = encode_block(ids, 50_257)
    assert zlib.crc32(block) == checksum
    assert np.array_equal(decode_block(block), ids)


@pytest.mark.parametrize("order", [0, 1, 2])
def test_compression_exploits_each_context_order(order):
    rng = np.random.default_rng(order)
    first, second = rng.integers(16, size=(2, 40_000))
    # Each random ID has 4 bits of entropy. For orders 1 and 2, a row's last ID is determined by the preceding IDs.
    columns = [
        [first],
        [first, first + 16],
        [first, second + 16, (first + second) % 16 + 32],
    ][order]
    entropy = 4 * max(order, 1) / len(columns)
    ids = np.column_stack(columns).ravel()
    bits_per_token = 8 * len(encode_block(ids, 50_257)) / len(ids)
    unigram_entropy = np.log2(16 * len(columns))
    assert entropy <= bits_per_token <= unigram_entropy + (-1 if order else 0.3)


def test_rejects_corrupt_bytes_and_out_of_range_ids():
    block = encode_block(np.arange(50), 50)
    for offset in range(len(block)):
        with pytest.raises(CorruptBlock):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
    with pytest.raises(ValueError, match="below the vocabulary size"):
        encode_block(np.arange(51), 50)


def test_query_matches_reference_token_ids(spark, small_data):
    docs = pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id")
    ids = reference_token_ids(BYTE_BPE_FILE, docs["text"].to_pylist(), 0)
    checksums = (zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in ids)
    expected = zip(
        docs["doc_id"].to_pylist(),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        checksums,
    )
    assert tuples(queries.token_store(spark, small_data)) == list(expected)


@pytest.mark.usefixtures("as_if_large")
def test_edge_cases_round_trip_in_order_across_blocks_and_files(spark, tmp_path):
    docs = make_df(spark, EDGE_CASE_DOCUMENTS, clashing="start ids file n_tokens")
    store_path = str(tmp_path / "a store")
    write_tokens(
        docs,
        store_path,
        resolve_tokenizer_path(BYTE_BPE_FILE),
        end_id=60_000,
        block_tokens=50_000,
        file_tokens=1,
    )
    actual = read_tokens(spark, store_path).orderBy("start").collect()
    doc_ids, texts = zip(*EDGE_CASE_DOCUMENTS)
    assert [row.doc_id for row in actual] == [None, 1, 2, 3, 4, 5, 5, 6, 6]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    ids = ((row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual)
    assert sort_tuples(ids) == sort_tuples(
        zip(doc_ids, reference_token_ids(BYTE_BPE_FILE, texts, 60_000))
    )

    files = sorted(Path(store_path).glob("*.tokens"))
    assert len(files) > 2
    assert tuples(read_manifest(spark, store_path), "file", "n_bytes") == [
        (f.name, f.stat().st_size) for f in files
    ]
    with pytest.raises(FileExistsError):
        write_tokens(docs, store_path, resolve_tokenizer_path(BYTE_BPE_FILE), end_id=0)
    files[0].write_bytes(b"\xff" * 8 + files[0].read_bytes()[8:])
    with pytest.raises(PythonException, match="CorruptBlock"):
        read_tokens(spark, store_path).collect()


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(
        make_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        end_id=0,
    )
    assert read_tokens(spark, str(tmp_path)).isEmpty()
