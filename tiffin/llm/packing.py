"""Packing of documents into as few training sequences as possible, splitting only those that exceed the capacity.

Spark computes a histogram of chunk lengths, ``packing_plan`` builds a plan from it, and each chunk is
assigned a slot in the plan based on its rank by length. This gives a global packing without collecting
the chunks on a single machine.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tiffin.llm.arrays import lengths_to_offsets, offsets_to_row_indices, to_binary
from tiffin.llm.packing_plan import SequenceBatch, plan_packing
from tiffin.llm.tasks import map_batches, rebatch_by_bytes
from tiffin.llm.tokenizing import encoder_of, broadcast_tokenizer
from tiffin.llm.wide_rows import WideRows
from tiffin.operators.ordered import with_running_aggregates

MAX_SEQUENCE_LENGTH = 4096


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text produces one chunk containing only ``eos_id``. Every
    row is treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            token_ids, token_offsets = encoder_of(tokenizer_broadcast.value).encode(
                batch["text"], eos_id
            )
            doc_chunk_offsets = lengths_to_offsets(
                -(-np.diff(token_offsets) // capacity)
            )
            doc_indices = offsets_to_row_indices(doc_chunk_offsets)
            chunk_indices = np.arange(len(doc_indices)) - doc_chunk_offsets[doc_indices]
            split_offsets = np.append(
                token_offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(split_offsets),
                    "ids": to_binary(token_ids, split_offsets),
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return map_batches(
        texts,
        chunk_documents,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    n_groups: int = 256,
    large_thresholds: Sequence[float] = (1 / 3, 1 / 4),
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on rows with ``doc_id``, ``piece`` and ``length``.

    Sequence ids start at 0, and each sequence's chunks are contiguous from offset 0. Equal-length chunks
    are ordered by a hash of ``doc_id`` and ``piece`` for reproducibility. Duplicate rows each get a slot.
    Rows whose length is null or outside 1 to ``capacity`` are kept unassigned. Empty input produces empty output.
    """
    wide_rows = WideRows(chunks, "pieces")
    lengths = wide_rows.narrow(
        length=col("length").cast("bigint"), draw=xxhash64("doc_id", "piece")
    )
    lengths = lengths.filter(col("length").between(1, capacity))

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in lengths.groupBy("length").count().collect():
        histogram[length] = count
    runs = chunks.sparkSession.sparkContext.broadcast(
        _runs_by_length(plan_packing(histogram, n_groups, large_thresholds))
    )

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first_sequence, offset, chunks_per_sequence, n_sequences = runs.value
        first_rank = lengths_to_offsets(chunks_per_sequence * n_sequences)
        for batch in batches:
            rank = batch["rank"].to_numpy() - 1
            run = np.searchsorted(first_rank, rank, side="right") - 1
            sequence, slot = np.divmod(rank - first_rank[run], chunks_per_sequence[run])
            assignments = {
                "sequence_id": first_sequence[run] + sequence,
                "offset": offset[run] + slot * length[run],
            }
            yield pa.record_batch({"row": batch["row"], **assignments})

    ranks = with_running_aggregates(
        lengths, [], ["length", "draw", "row"], sums={"rank": lit(1)}
    ).select("row", "rank")
    return wide_rows.attach(
        map_batches(
            ranks, assign_slots, "row bigint, sequence_id bigint, offset bigint"
        ),
        "left",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``lengths`` of its chunks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def _runs_by_length(plan: Sequence[SequenceBatch]) -> np.ndarray:
    """Return runs sorted by length, as arrays of length, first sequence id, offset, chunks per sequence and sequence count."""
    runs, first_sequence = [], 0
    for batch in plan:
        offset = 0
        for length, chunks_per_sequence in batch.runs:
            runs.append(
                (length, first_sequence, offset, chunks_per_sequence, batch.count)
            )
            offset += length * chunks_per_sequence
        first_sequence += batch.count
    return np.array(sorted(runs), np.int64).reshape(-1, 5).T
