"""The Bronze table, appended to by one stream and consumed by downstream streams."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    count,
    count_distinct,
    input_file_name,
    least,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tiffin.functions.times import utc_date
from tiffin.operators.frames import create_small_df, union_by_name
from tiffin.schemas import BRONZE_FIELDS, to_ddl
from tiffin.sources.files import Folder, input_files
from tiffin.sources.streams import read_parquet_stream
from tiffin.sources.table import Commit, Table

DEFAULT_FILE_BYTES = 512 * 1024**2
_STORED_FIELDS = {**BRONZE_FIELDS, "ingest_date": "date"}


class LandingTable:
    """The Bronze table, written exactly once by Spark's streaming file sink and partitioned by ingestion date.

    Sink files are immutable, since a downstream stream would treat rewritten files as new data.
    Compaction copies them to a separate table and records the source files. Batch reads union
    that table with all uncompacted sink files, regardless of their ingestion date.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.compacted = Table(spark, f"{path}_compacted", partition_by="ingest_date")
        self._folder = Folder(spark, path)

    def appender(self, bronze_df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends Bronze rows."""
        dated_df = bronze_df.withColumn("ingest_date", utc_date("_ingested_at"))
        return (
            dated_df.writeStream.format("parquet")
            .partitionBy("ingest_date")
            .option("path", self.path)
        )

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Read Bronze as a stream in ingestion order. Rows ingested together may span several micro-batches."""
        self._folder.create()
        return read_parquet_stream(
            self.spark, self.path, _STORED_FIELDS, batch_bytes
        ).drop("ingest_date")

    def exists(self) -> bool:
        """Return whether any rows have been ingested."""
        return self.compacted.exists() or bool(self._folder.names("ingest_date=*"))

    def read(self) -> DataFrame:
        """Read all ingested rows."""
        return self.read_dated().drop("ingest_date")

    def read_dated(self) -> DataFrame:
        """Read all ingested rows, keeping the ``ingest_date`` column for partition pruning."""
        last_commit = self.compacted.last_commit()
        if not last_commit.number:
            return self._scan([self.path])
        return union_by_name(
            self._scan(self._uncompacted(last_commit)), self.compacted.read(last_commit)
        )

    def compact(self, before: date, file_bytes: int = DEFAULT_FILE_BYTES) -> list[date]:
        """Compact partitions older than ``before`` into files of about ``file_bytes`` and return their dates.

        Each output file is written by its own task, and all of them are committed atomically.
        Rows that arrive later in a compacted partition are read from the sink until the next compaction.
        """
        last_commit = self.compacted.last_commit()
        root = f"{self._folder.uri()}/"
        files = [
            file
            for file in self._uncompacted(last_commit)
            if file < f"{root}ingest_date={before}"
        ]
        if not files:
            return []
        uncompacted_df = self._scan(files)
        file_sizes_df = uncompacted_df.select(
            "ingest_date", "_metadata.file_name", "_metadata.file_size"
        ).distinct()
        target_file_count = least(count("*"), ceil(F.sum("file_size") / file_bytes))
        file_counts = dict(
            sorted(
                file_sizes_df.groupBy("ingest_date").agg(target_file_count).collect()
            )
        )
        if file_counts:
            day_idx = array_position(lit(list(file_counts)), col("ingest_date")) - 1
            partition_offset = lit([0, *accumulate(file_counts.values())])[day_idx]
            bucket = pmod(
                xxhash64("_metadata.file_name", "_metadata.row_index"),
                lit([*file_counts.values()])[day_idx],
            )
            repartitioned_df = uncompacted_df.repartitionById(
                sum(file_counts.values()), (partition_offset + bucket).cast("int")
            )
            source_files = [
                *(last_commit.built_from or ()),
                *(file.removeprefix(root) for file in files),
            ]
            sorted_df = repartitioned_df.sortWithinPartitions(
                "ingest_date", "_ingested_at"
            )
            self.compacted.replace_files([], sorted_df, built_from=source_files)
        return list(file_counts)

    def compacted_files(self, commit: Commit | None = None) -> list[str]:
        """Return the sink files already compacted, which are only needed until streams have consumed them."""
        root = self._folder.uri()
        return [
            f"{root}/{name}"
            for name in (commit or self.compacted.last_commit()).built_from or ()
        ]

    def _uncompacted(self, commit: Commit) -> list[str]:
        return sorted(
            set(input_files(self._scan([self.path])))
            - set(self.compacted_files(commit))
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(_STORED_FIELDS)).option(
            "basePath", self.path
        )
        return (
            reader.parquet(*paths)
            if paths
            else create_small_df(self.spark, [], _STORED_FIELDS)
        )


def count_files_per_day(df: DataFrame) -> DataFrame:
    """Count the data files in each ``ingest_date`` partition."""
    files_df = df.select("ingest_date", input_file_name().alias("file"))
    return files_df.groupBy("ingest_date").agg(count_distinct("file").alias("files"))
