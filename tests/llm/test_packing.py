"""Tests for sequence packing: plans are valid and near-optimal, and documents are recoverable from sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_df, reference_token_ids
from tests.support import tuples
from tiffin.llm import queries
from tiffin.llm.packing import tokenize_and_chunk, pack, assemble_sequences
from tiffin.llm.packing_plan import pack_best_fit, split_into_equal_groups, plan_packing
from tiffin.llm.tokenizing import resolve_tokenizer_path

WORD_BPE_FILE = "word_bpe_49k.json"


def make_histogram(counts, capacity):
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def count_sequences(plan):
    return sum(batch.count for batch in plan)


def get_sequence_lengths(packed):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in tuples(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.sampled_from([1, 2, 7, 1000, 10**11])),
    st.integers(1, 30),
)
def test_plan_places_each_chunk_once_within_capacity(counts, num_groups):
    placed = Counter()
    for batch in plan_packing(
        make_histogram(counts, 60), 60 // num_groups, [1 / num_groups]
    ):
        assert (
            batch.count > 0
            and 0
            <= batch.room
            == 60 - sum(length * count for length, count in batch.runs)
            < 60
        )
        for length, count in batch.runs:
            placed[length] += count * batch.count
    assert placed == counts


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_bulk_packing_matches_sequential_best_fit(lengths):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((free for free in free_capacities if free >= length), default=20)
        if best_fit < 20:
            free_capacities.remove(best_fit)
        free_capacities.append(best_fit - length)
    plan = pack_best_fit([], sorted(Counter(lengths).items(), reverse=True), 20)
    assert [batch.room for batch in plan for _ in range(batch.count)] == sorted(
        free_capacities
    )


def test_groups_have_equal_chunk_counts():
    assert split_into_equal_groups([(9, 1), (8, 6), (7, 1)], 3) == [
        [[9, 1], [8, 2]],
        [[8, 3]],
        [[8, 1], [7, 1]],
    ]


def test_configurations_find_optimal_packing_missed_by_best_fit():
    counts = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert count_sequences(pack_best_fit([], counts.items(), 100)) == 11_000
    assert (
        count_sequences(plan_packing(make_histogram(counts, 100), 10, [1 / 5])) == 9000
    )


def test_query_packs_all_tokens_near_optimally(spark, small_data):
    docs = pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id")
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(chunk := np.array(ids[start : start + 4096], "<u4")),
            zlib.crc32(chunk),
        )
        for doc_id, ids in zip(
            docs["doc_id"].to_pylist(),
            reference_token_ids(WORD_BPE_FILE, docs["text"].to_pylist(), 1),
        )
        for start in range(0, len(ids), 4096)
    ]
    packed = queries.sequence_packing(spark, small_data)
    assert tuples(packed, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    lengths = get_sequence_lengths(packed)
    assert max(lengths) <= 4096 and len(lengths) <= sum(lengths) / 4096 + 2


@pytest.mark.usefixtures("as_if_large")
def test_sequences_preserve_chunks_with_edge_cases_and_skewed_lengths(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, "a " * 63),
        (8, "a " * 64),
        *((n, "a few words") for n in range(10, 600)),
    ]
    docs = make_df(spark, rows, clashing="piece length ids")
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(WORD_BPE_FILE), 1, capacity=64
    )
    packed = pack(chunks, capacity=64)
    assert max(get_sequence_lengths(packed)) == 64

    actual = Counter()
    for sequence in assemble_sequences(packed).collect():
        parts = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        actual.update(zip(sequence.doc_ids, map(tuple, parts)))
    tokenized_docs = zip(
        rows, reference_token_ids(WORD_BPE_FILE, [text for _, text in rows], 1)
    )
    assert actual == Counter(
        (row[0], tuple(ids[i : i + 64]))
        for row, ids in tokenized_docs
        for i in range(0, len(ids), 64)
    )


def test_chunks_with_invalid_lengths_are_kept_unassigned(spark):
    rows = [
        (n, 0, length, "clash", "clash") for n, length in enumerate([None, 0, 11, 10])
    ]
    chunks = spark.createDataFrame(
        rows, "doc_id long, piece int, length int, row string, offset string"
    )
    actual = tuples(pack(chunks, capacity=10), "length", "row", "sequence_id", "offset")
    assert actual == [
        (length, "clash", *((0, 0) if length == 10 else (None, None)))
        for length in (None, 0, 10, 11)
    ]
    assert pack(
        tokenize_and_chunk(make_df(spark, []), resolve_tokenizer_path(WORD_BPE_FILE), 1)
    ).isEmpty()
