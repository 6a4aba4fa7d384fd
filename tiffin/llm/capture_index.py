"""A two-level index of web captures, sorted by SURT key (the URL with its host labels reversed).

The lower level stores the sorted lines in gzip blocks of a few hundred lines each. The upper level is a
sparse directory with the first key and byte range of each block. A lookup is a binary search of the
directory followed by one range read of a block. Both levels are sharded by key range, and a reader
caches only the directories of recently used shards.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    trim,
)

from tiffin.llm.tasks import create_file, map_batches, open_file
from tiffin.llm.warc_records import gunzip_member, gzip_member

LINES_PER_BLOCK = 256
BLOCKS_PER_SHARD = 1 << 16
# Matches scheme, user, host, port, path and query. The fragment is not part of a capture.
_URL_PATTERN = r"(?s)^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:[0-9]*)?([^?#]*)(?:\?([^#]*))?"


def surt_key(url: Column) -> Column:
    """The sort key of a URL: ``https://www.Example.com/a?y=1&x=2#top`` gives ``com,example)/a?x=2&y=1``.

    All captures of a domain and its subdomains lie together in this order. Null counts as empty. The key
    has no spaces or control characters, so a space can end it.
    """
    escaped_url = regexp_replace(
        lower(trim(coalesce(url, lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        regexp_extract(escaped_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    host_labels = split(regexp_replace(host, r"^www[0-9]*\.|\.$", ""), r"\.")
    sorted_query = nullif(array_join(sort_array(split(query, "&")), "&"), lit(""))
    base_key = concat(
        array_join(reverse(host_labels), ","),
        regexp_replace(port, r"^:(80|443)?$", ""),
        lit(")"),
        regexp_replace(path, r"^$", "/"),
    )
    return concat_ws("?", base_key, sorted_query)


def write_index(
    entries_df: DataFrame, index_dir: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Index rows by ``key``, storing the other columns as the lookup result. The shard list is written last."""

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
        blocks = iter(lambda: list(islice(lines, lines_per_block)), [])
        for shard_number, first_block in enumerate(blocks):
            shard = f"index-{TaskContext.get().partitionId():07}-{shard_number:05}"
            directory = []
            with create_file(f"{index_dir}/{shard}.blocks.gz") as stream:
                for block in chain([first_block], islice(blocks, BLOCKS_PER_SHARD - 1)):
                    member = gzip_member(
                        "".join(f"{line}\n" for line in block).encode(), level=6
                    )
                    directory.append(
                        (
                            block[0].partition("\t")[0],
                            stream.tell(),
                            stream.write(member),
                        )
                    )
            with create_file(f"{index_dir}/{shard}.directory.json") as stream:
                stream.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "first_key": directory[0][0]}]
            )

    line = concat_ws("\t", "key", to_json(struct(*entries_df.drop("key").columns)))
    sorted_df = (
        entries_df.select(line.alias("line"))
        .repartitionByRange("line")
        .sortWithinPartitions("line")
    )
    map_batches(
        sorted_df, write_shards, "shard string, first_key string"
    ).write.parquet(f"{index_dir}/_shards")


def list_shards(spark: SparkSession, index_dir: str) -> list[tuple[str, str]]:
    """Return each shard's first key and name. There is one shard per writer task, or per 16 million lines."""
    shards_df = spark.read.schema("shard string, first_key string").parquet(
        f"{index_dir}/_shards"
    )
    return [(first_key, shard) for shard, first_key in sorted(shards_df.collect())]


class IndexReader:
    """Searches an index from within a Spark task. Lookups in ascending key order read each block only once."""

    def __init__(self, index_dir: str, shards: list[tuple[str, str]]):
        self._shards = shards
        self._open = lru_cache(64)(
            lambda filename: open_file(f"{index_dir}/{filename}")
        )
        self._directory = lru_cache(4)(self._read_directory)
        self._block = lru_cache(64)(self._read_block)

    def read_range(self, filename: str, offset: int, length: int) -> bytes:
        """Read and decompress one gzip member from a file stored alongside the index."""
        return gunzip_member(self._open(filename).read_at(length, offset))

    def blocks_for(self, prefix: str) -> Iterator[tuple[str, int, int]]:
        """Yield the shard and byte range of each block that may contain keys starting with ``prefix``."""
        for _, shard in _iter_parts_for_prefix(self._shards, prefix):
            for _, offset, length in _iter_parts_for_prefix(
                self._directory(shard), prefix
            ):
                yield shard, offset, length

    def entries_in(self, block: tuple[str, int, int], prefix: str) -> Iterator[str]:
        """Yield the block's entries whose keys start with ``prefix``, as JSON strings."""
        lines = self._block(*block)
        for line in islice(lines, bisect_left(lines, prefix), None):
            key, _, entry = line.partition("\t")
            if not key.startswith(prefix):
                return
            yield entry

    def _read_directory(self, shard: str) -> list[list]:
        stream = self._open(f"{shard}.directory.json")
        return json.loads(stream.read_at(stream.size(), 0))

    def _read_block(self, shard: str, offset: int, length: int) -> list[str]:
        return (
            self.read_range(f"{shard}.blocks.gz", offset, length)
            .decode()
            .split("\n")[:-1]
        )


def search_index(requests_df: DataFrame, index_dir: str) -> DataFrame:
    """Join each request to the entries whose keys start with its ``prefix``, adding a JSON ``entry`` column.

    Candidate blocks are looked up in the directory first, then the rows are repartitioned by block. This
    spreads a broad prefix, such as a large host's, across many tasks. A null prefix matches nothing.
    """
    shards_broadcast = requests_df.sparkSession.sparkContext.broadcast(
        list_shards(requests_df.sparkSession, index_dir)
    )
    request_schema = requests_df.schema.toDDL()

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = IndexReader(index_dir, shards_broadcast.value)
        for batch in batches:
            matches = (
                map(json.dumps, reader.blocks_for(prefix))
                for prefix in batch["prefix"].to_pylist()
            )
            yield from _explode_matches(batch, "block", matches)

    def find_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = IndexReader(index_dir, shards_broadcast.value)
        for batch in batches:
            lookups = zip(batch["block"].to_pylist(), batch["prefix"].to_pylist())
            matches = (
                reader.entries_in(json.loads(block), prefix)
                for block, prefix in lookups
            )
            yield from _explode_matches(batch.drop_columns("block"), "entry", matches)

    sorted_df = (
        requests_df.dropna(subset="prefix")
        .repartitionByRange("prefix")
        .sortWithinPartitions("prefix")
    )
    blocks_df = map_batches(sorted_df, find_blocks, f"{request_schema}, block string")
    repartitioned_df = blocks_df.repartition("block").sortWithinPartitions("block")
    return map_batches(
        repartitioned_df, find_entries, f"{request_schema}, entry string"
    )


def _iter_parts_for_prefix(parts: list, prefix: str) -> Iterator:
    """Yield the shards or blocks whose key ranges may match ``prefix``. Each part's first element is its first key."""
    index = bisect_left(parts, prefix, key=lambda part: part[0])
    yield from parts[max(index - 1, 0) : index]
    while index < len(parts) and parts[index][0].startswith(prefix):
        yield parts[index]
        index += 1


def _explode_matches(
    batch: pa.RecordBatch, column: str, matches: Iterator[Iterator[str]]
) -> Iterator[pa.RecordBatch]:
    """Explode each row into one row per match, stored in ``column``, and yield batches of bounded size."""
    pairs = (
        (row_index, value)
        for row_index, values in enumerate(matches)
        for value in values
    )
    while chunk := list(islice(pairs, 10_000)):
        row_indices, values = zip(*chunk)
        yield batch.take(list(row_indices)).append_column(column, pa.array(values))
