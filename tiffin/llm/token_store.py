"""Store a corpus as compressed token ids, in files ordered by ascending ``doc_id``.

A store is a directory of ``.tokens`` files and a Parquet table ``_manifest`` with one row per file. The
manifest is written last, so a store without one is incomplete. Documents never span files. Each file
contains ``range_coder`` blocks; a zlib-compressed index of 64-bit integers with each block's size and each
document's id, id validity flag and length; and a trailer with the block count, index size and magic bytes.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64, zeroifnull

from tiffin.llm.arrays import CHUNK_BYTES, lengths_to_offsets, to_binary
from tiffin.llm.range_coder import CorruptBlock, decode_block, encode_block
from tiffin.llm.tasks import (
    create_file,
    map_batches,
    create_output_dir,
    open_file,
    rebatch_by_bytes,
)
from tiffin.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Encoder,
    encoder_of,
    broadcast_tokenizer,
)
from tiffin.sources.files import Folder

BLOCK_TOKENS = 1 << 22
FILE_TOKENS = 1 << 28
_MAGIC_BYTES = b"TOKENS01"
_TRAILER = struct.Struct("<QQ8s")
_MANIFEST_SCHEMA = "file string, n_docs bigint, n_tokens bigint, n_bytes bigint"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the token ids to a new store.

    Null texts are treated as empty, and texts are never truncated. Every row is written: rows with a null
    ``doc_id`` come first, and rows with the same one are adjacent. Other columns are ignored. Empty input
    produces a store with no token files. The writer rolls over to a new file after reaching ``file_tokens``.
    """
    output_dir = create_output_dir(docs.sparkSession, path)
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining_batches = rebatch_by_bytes(batches, 2 * CHUNK_BYTES)
        for file_index, first_batch in enumerate(remaining_batches):
            file_name = (
                f"part-{TaskContext.get().partitionId():07}-{file_index:05}.tokens"
            )
            with create_file(f"{output_dir}/{file_name}") as stream:
                encoder = encoder_of(tokenizer_broadcast.value)
                stats = _write_file(
                    stream,
                    chain([first_batch], remaining_batches),
                    encoder,
                    end_id,
                    block_tokens,
                    file_tokens,
                )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **stats}])

    sort_keys = "doc_id", xxhash64("text")
    sorted_df = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files_df = map_batches(
        sorted_df, write_partition, _MANIFEST_SCHEMA, keep_memory=True
    )
    manifest_df = files_df.withColumn(
        "start", zeroifnull(F.sum("n_tokens").over(preceding_files))
    )
    manifest_df.write.parquet(f"{output_dir}/_manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file in a store, with its sizes and its global token offset as ``start``."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{path}/_manifest"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt file fails the job.
    """
    store_uri = Folder(spark, path).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{store_uri}/{entry['file']}") as stream:
                yield from _read_file(stream, entry["start"])

    files_df = read_manifest(spark, path).select("file", "start")
    repartitioned_df = files_df.repartition(max(files_df.count(), 1))
    return map_batches(
        repartitioned_df,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        keep_memory=True,
    )


def _write_file(
    stream: pa.NativeFile,
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    block_tokens: int,
    file_tokens: int,
) -> dict[str, int]:
    vocabulary_size = max(encoder.vocabulary_size, end_id + 1)
    block_sizes = []
    doc_metadata = []
    buffer = np.empty(0, TOKEN_ID_DTYPE)
    n_tokens = 0
    for batch in batches:
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        doc_ids = batch["doc_id"]
        doc_metadata.append(
            np.column_stack(
                [pc.fill_null(doc_ids, 0), doc_ids.is_valid(), np.diff(offsets)]
            )
        )
        buffer = np.concatenate([buffer, token_ids])
        while len(buffer) > block_tokens:
            block_sizes.append(
                stream.write(encode_block(buffer[:block_tokens], vocabulary_size))
            )
            buffer = buffer[block_tokens:]
        n_tokens += len(token_ids)
        if n_tokens >= file_tokens:
            break
    block_sizes.append(stream.write(encode_block(buffer, vocabulary_size)))
    index = zlib.compress(
        np.concatenate([block_sizes, *doc_metadata], axis=None).astype("<i8").tobytes()
    )
    stream.write(index + _TRAILER.pack(len(block_sizes), len(index), _MAGIC_BYTES))
    return {
        "n_docs": sum(map(len, doc_metadata)),
        "n_tokens": n_tokens,
        "n_bytes": stream.tell(),
    }


def _read_file(stream: pa.NativeFile, token_offset: int) -> Iterator[pa.RecordBatch]:
    """Decode a token file, yielding one batch per block with the documents that end in that block."""
    trailer_offset = stream.size() - _TRAILER.size
    n_blocks, index_size, magic = _TRAILER.unpack(
        stream.read_at(_TRAILER.size, trailer_offset)
    )
    if magic != _MAGIC_BYTES:
        raise CorruptBlock("the file is cut off, or is no token file")
    index = np.frombuffer(
        zlib.decompress(stream.read_at(index_size, trailer_offset - index_size)), "<i8"
    )
    doc_ids, has_id, lengths = index[n_blocks:].reshape(-1, 3).T
    offsets = lengths_to_offsets(lengths)

    stream.seek(0)
    start_doc, buffer = 0, np.empty(0, TOKEN_ID_DTYPE)
    for block_size in index[:n_blocks].tolist():
        buffer = np.concatenate([buffer, decode_block(stream.read(block_size))])
        end_doc = (
            np.searchsorted(offsets, offsets[start_doc] + len(buffer), side="right") - 1
        )
        buffer_offsets = offsets[start_doc : end_doc + 1] - offsets[start_doc]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_ids[start_doc:end_doc], mask=has_id[start_doc:end_doc] == 0
                ),
                "start": token_offset + offsets[start_doc:end_doc],
                "n_tokens": lengths[start_doc:end_doc],
                "ids": to_binary(buffer, buffer_offsets),
            }
        )
        start_doc = end_doc
        buffer = buffer[buffer_offsets[-1] :]
