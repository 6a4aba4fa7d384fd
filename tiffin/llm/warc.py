"""Write web pages to WARC archives with deduplicated payloads and an index for looking up captures by URL.

An archive is a directory of ``.warc.gz`` files plus a ``capture_index`` over their records. A capture key
consists of the URL's ``surt_key``, a space, the page id and a trailing space.
"""

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    length,
    lit,
    sha2,
    shiftright,
    struct,
    when,
)

from tiffin.llm.arrays import CHUNK_BYTES
from tiffin.llm.capture_index import (
    LINES_PER_BLOCK,
    IndexReader,
    search_index,
    surt_key,
    write_index,
)
from tiffin.llm.tasks import (
    map_batches,
    create_output_dir,
    open_staged_file,
    commit_staged_files,
)
from tiffin.llm.warc_records import (
    REVISIT,
    gzip_member,
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from tiffin.operators.joins import lookup_join, get_shuffle_partitions
from tiffin.sources.files import Folder
from tiffin.sources.scratch import materialize

FILE_BYTES = 1024**3
MIN_DEDUP_BYTES = 100

_WRITTEN_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "digest": pa.string(),
        "refers_to": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
_BYTE_RANGE_TYPE = "struct<file: string, offset: bigint, length: bigint>"


def capture_key(url: Column, page_id: Column) -> Column:
    """Build the index prefix for one page. Use ``surt_key`` plus a space to match all captures of a URL."""
    return concat(
        surt_key(url), lit(" "), coalesce(page_id.cast("string"), lit("-")), lit(" ")
    )


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_dedup_bytes: int = MIN_DEDUP_BYTES,
    file_bytes: int = FILE_BYTES,
    lines_per_block: int = LINES_PER_BLOCK,
    compression_level: int = 3,
) -> None:
    """Write a new indexed archive with one record per row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_dedup_bytes`` are deduplicated: the lowest page id gets a response
    record and higher ids get revisit records. Rows tied for the lowest id and rows with a null id are also
    responses. Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and payloads
    are never truncated. Other columns are ignored. Empty input produces a valid, empty archive.

    Only files from successful task attempts are committed, so reading every ``.warc.gz`` in the directory
    returns each record exactly once, even after executor loss.
    """
    output_dir = create_output_dir(pages.sparkSession, path)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, 64)
            for batch in batches
            for offset in range(0, batch.num_rows, 64)
        )
        page_iter = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for file_index, first_page in enumerate(page_iter):
            # A retry may receive rows in a different order, so it must not overwrite an earlier attempt's file.
            task = TaskContext.get()
            file_name = f"pages-{task.partitionId():07}-{file_index:05}-{task.taskAttemptId()}.warc.gz"
            records = []
            with open_staged_file(f"{output_dir}/{file_name}") as stream:
                stream.write(
                    gzip_member(
                        build_warcinfo_record(file_name, warc_date), compression_level
                    )
                )
                for page in chain([first_page], page_iter):
                    member = gzip_member(
                        build_page_record(page, warc_date), compression_level
                    )
                    del page["payload"]
                    records.append(
                        page
                        | {
                            "file": file_name,
                            "offset": stream.tell(),
                            "length": stream.write(member),
                        }
                    )
                    if stream.tell() >= file_bytes:
                        break
                    if len(records) == 10_000:
                        yield pa.RecordBatch.from_pylist(
                            records, _WRITTEN_RECORD_SCHEMA
                        )
                        records = []
            yield pa.RecordBatch.from_pylist(records, _WRITTEN_RECORD_SCHEMA)

    written_records = materialize(
        map_batches(
            _with_revisit_references(pages, min_dedup_bytes),
            write_partition,
            _WRITTEN_RECORD_SCHEMA,
        ),
        "records",
    )
    commit_staged_files(written_records, output_dir)
    write_index(_build_index_entries(written_records), output_dir, lines_per_block)


def read_captures(requests: DataFrame, path: str) -> DataFrame:
    """Return captures whose keys start with a requested ``prefix``, using index lookups and byte-range reads.

    The output has ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``. A revisit's
    payload is read from its original response. Prefixes are deduplicated and a null prefix matches nothing.
    A payload digest mismatch fails the job.
    """
    archive_uri = Folder(requests.sparkSession, path).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = IndexReader(archive_uri, [])
        captures = []
        batch_bytes = 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            captures.append(_read_capture(reader, entry))
            batch_bytes += len(captures[-1]["payload"]) + entry["record"]["length"]
            if batch_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)
                captures, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)

    matches = search_index(requests.select("prefix").distinct(), archive_uri)
    entries = matches.select(
        inline(
            array(
                from_json(
                    "entry", f"record {_BYTE_RANGE_TYPE}, original {_BYTE_RANGE_TYPE}"
                )
            )
        )
    )
    # One task reads adjacent records in order. Set the partition count, as entry size does not reflect read cost.
    partition_cols = col("record.file"), shiftright("record.offset", 18)
    partitioned_entries = entries.repartition(
        get_shuffle_partitions(requests.sparkSession), *partition_cols
    )
    return map_batches(
        partitioned_entries.sortWithinPartitions("record"),
        read_partition,
        _CAPTURE_SCHEMA,
    )


def _with_revisit_references(pages: DataFrame, min_dedup_bytes: int) -> DataFrame:
    """Return pages with their payload, digest and, for revisits, the original page's id and URL."""
    payload = coalesce(col("html"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    originals = (
        hashed_pages.filter(
            col("page_id").isNotNull() & (length("payload") >= min_dedup_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            F.max("page_id").alias("last_id"),
        )
        .filter(col("original.page_id") < col("last_id"))
        .drop("last_id")
    )
    original = when(col("original.page_id") < col("page_id"), col("original"))
    return lookup_join(
        hashed_pages,
        materialize(originals, "originals"),
        ["digest"],
        ["page_id", "url"],
    ).select(
        *hashed_pages.columns,
        original["page_id"].alias("refers_to"),
        original["url"].alias("refers_to_url"),
    )


def _build_index_entries(written_records: DataFrame) -> DataFrame:
    """Return each record's key and byte range. Revisits include the response's range to avoid a second lookup."""
    key = capture_key(col("url"), col("page_id"))
    byte_range = struct("file", "offset", "length")
    is_response = col("refers_to").isNull() & col("page_id").isNotNull()
    first_response = F.min(
        when(is_response, struct("page_id", "url", byte_range.alias("record")))
    )
    revisited_responses = (
        written_records.groupBy("digest")
        .agg(
            F.min("refers_to").alias("refers_to"),
            first_response["record"].alias("original"),
        )
        .dropna()
    )
    joined = lookup_join(
        written_records,
        materialize(revisited_responses, "revisited"),
        ["digest", "refers_to"],
        ["file", "offset"],
    )
    return joined.select(key.alias("key"), byte_range.alias("record"), "original")


def _read_capture(reader: IndexReader, entry: dict) -> dict:
    record = response = parse_record(reader.read_range(*entry["record"].values()))
    is_revisit = record.fields["WARC-Type"] == REVISIT
    if is_revisit:
        response = parse_record(reader.read_range(*entry["original"].values()))
    if (
        f"sha256:{hashlib.sha256(response.payload).hexdigest()}"
        != record.fields["WARC-Payload-Digest"]
    ):
        raise ValueError(
            f"the payload of {record.fields['WARC-Record-ID']} does not match its digest"
        )
    page_id = record.fields.get("WARC-Page-ID")
    return {
        "page_id": None if page_id is None else int(page_id),
        "url": record.fields["WARC-Target-URI"],
        "record_type": record.fields["WARC-Type"],
        "refers_to": int(response.fields["WARC-Page-ID"]) if is_revisit else None,
        "payload": response.payload,
    }
