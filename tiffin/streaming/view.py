"""Base classes and helpers for live views: jobs that incrementally maintain one table from one stream."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tiffin.functions.times import to_micros, shift_timestamp
from tiffin.session import stream_settings
from tiffin.sources.lake import Lake
from tiffin.sources.silver import REPLACED, as_inserts
from tiffin.sources.table import Batch, Table
from tiffin.streaming.runner import batch_writer, start, wait_for

LIVE_TRIGGER_INTERVAL = "30 seconds"

# Rows arrive in ingestion order, but one ingestion timestamp can span two micro-batches. Watermarks on
# ingestion time use this delay so that rows in the second batch are not dropped as late.
INGEST_TIME_TOLERANCE = timedelta(minutes=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark watermarks and windows."""
    return f"{to_micros(duration)} microseconds"


def to_weighted_events(
    changes: DataFrame, columns: Sequence[str], allowed_lateness: timedelta
) -> DataFrame:
    """Convert Silver changes to events with a ``weight``: 1 for a new row, -1 to retract the row it replaced.

    Each event has ``status``, ``event_ts`` and the given ``columns``. A change neither adds nor retracts an
    event that occurred more than ``allowed_lateness`` before the change was ingested.
    """

    def build_event(prefix: str, weight: int) -> Column:
        is_within_lateness = greatest(
            "_ingested_at", f"{prefix}_ingested_at"
        ) <= shift_timestamp(f"{prefix}event_ts", allowed_lateness)
        fields = (col(prefix + name).alias(name) for name in ("event_ts", *columns))
        return when(is_within_lateness, struct(*fields, lit(weight).alias("weight")))

    return changes.select(
        "status",
        inline(
            array_compact(array(build_event("", 1), build_event(f"{REPLACED}.", -1)))
        ),
    )


class LiveView(ABC):
    """Base class for views that keep ``live/<name>`` in a lake up to date and resume from a checkpoint on restart."""

    name: str
    columns: tuple[str, ...]
    keys: tuple[str, ...] = ()
    partition_by: str | None = None

    def __init__(self, lake: Lake):
        self.lake = lake
        self.table = lake.table(f"live/{self.name}", self.keys, self.partition_by)
        self._tables = {"": self.table}

    def chosen(self, df: DataFrame) -> DataFrame:
        """Select the view's ``columns``. Views that consume Silver changes see plain Silver rows as inserts."""
        return (df if REPLACED in df.columns else as_inserts(df)).select(*self.columns)

    @abstractmethod
    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the view's stream writers, keyed by checkpoint name. ``df`` has the view's ``columns``."""

    def start(
        self,
        df: DataFrame,
        checkpoint_root: str | None = None,
        every: str | None = LIVE_TRIGGER_INTERVAL,
    ) -> list[StreamingQuery]:
        root = checkpoint_root or self.lake.checkpoints
        writers = self.writers(self.chosen(df))
        with stream_settings(df.sparkSession):
            return [
                start(writer, f"{root}/{name}", every)
                for name, writer in writers.items()
            ]

    def drain(self, df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        wait_for(self.start(df, every=None))

    def read(self) -> DataFrame:
        return self.table.read()

    def side_table(
        self, suffix: str, keys: tuple[str, ...] = (), partition_by: str | None = None
    ) -> Table:
        """Register and return an auxiliary table that persists the view's state between micro-batches."""
        self._tables[suffix] = self.lake.table(
            f"live/{self.name}_{suffix}", keys, partition_by
        )
        return self._tables[suffix]

    def batch_writer(
        self, df: DataFrame, write_batch: Callable[[DataFrame, Batch], None]
    ) -> DataStreamWriter:
        return batch_writer(df, write_batch, self._tables.values())

    def upserter(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the groups of a streaming aggregation updated by each micro-batch.

        Replayed batches are rewritten idempotently rather than skipped, because Spark saves its state
        only as rows are consumed.
        """
        return self.batch_writer(
            aggregated_df, lambda batch_df, _: self.table.upsert(batch_df)
        ).outputMode("update")


class AppendOnlyView(LiveView):
    """An append-only view, written to a plain Parquet directory by Spark's exactly-once file sink."""

    @abstractmethod
    def derive(self, df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows to append."""

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            self.name: self.derive(df)
            .writeStream.format("parquet")
            .option("path", self.table.path)
        }

    def read(self) -> DataFrame:
        return self.lake.spark.read.parquet(self.table.path)
