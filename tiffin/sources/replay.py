"""Replay a stored table in arrival order, either in batches or as a stream.

Used to backfill a job from historical data, with watermarks and timers behaving as they did live.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from tiffin.session import SQL_SETTINGS, unless_set
from tiffin.sources.scratch import ScratchFolder

# Batch size scales with the core count, since each batch's state must fit on the executors.
BATCH_ROWS_PER_CORE = 1_000_000
# Concurrent writers let a task keep one file open per span, which avoids sorting by span and spilling.
_COPY_SETTINGS = SQL_SETTINGS | {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class Spans:
    """Equal-width ranges of the ``clock`` timestamp column that cover a table. Equal timestamps share a span."""

    clock: str
    first_micros: int
    span_micros: int
    count: int

    @classmethod
    def over(cls, df: DataFrame, clock: str, at_least: int = 2) -> "Spans":
        """Compute the spans for a table. Larger tables get more, so stateful jobs can evict state as they advance."""
        micros = unix_micros(clock)
        row_count, start, end = df.agg(
            F.count("*"), zeroifnull(F.min(micros)), zeroifnull(F.max(micros))
        ).first()
        cores = df.sparkSession.sparkContext.defaultParallelism
        span_count = max(at_least, math.ceil(row_count / (cores * BATCH_ROWS_PER_CORE)))
        return cls(clock, start, (end - start) // span_count + 1, span_count)

    def number(self) -> Column:
        """Return the zero-based span index of each row."""
        return call_function(
            "div", unix_micros(self.clock) - self.first_micros, lit(self.span_micros)
        )

    def split(self, df: DataFrame) -> list[DataFrame]:
        """Return one DataFrame per span, oldest first, using simple range filters that allow predicate pushdown."""
        bounds = [
            timestamp_micros(lit(self.first_micros + n * self.span_micros))
            for n in range(self.count + 1)
        ]
        return [
            df.filter((col(self.clock) >= low) & (col(self.clock) < high))
            for low, high in pairwise(bounds)
        ]


class Replay:
    """A staged copy of a DataFrame, partitioned into ``Spans`` that are released to a stream one at a time."""

    def __init__(self, df: DataFrame, clock: str, min_batches: int = 2):
        self._rows = df
        self._folder = ScratchFolder(df.sparkSession, "replay")
        self._spans = Spans.over(df, clock, min_batches)
        self._released = 0
        self.source = f"{self._folder.path}/released/*"
        with unless_set(df.sparkSession, _COPY_SETTINGS):
            df.withColumn("span", self._spans.number()).write.partitionBy(
                "span"
            ).parquet(f"{self._folder.path}/held")
        self._folder.create("released/start")

    @property
    def remaining(self) -> int:
        """The number of spans not yet released."""
        return self._spans.count - self._released

    def stream(self) -> DataFrame:
        """Read the released rows as a stream."""
        return self._rows.sparkSession.readStream.schema(self._rows.schema).parquet(
            self.source
        )

    def release(self) -> None:
        """Publish the next span to the stream. A span with no rows produces an empty batch."""
        staged_path = f"held/span={self._released}"
        if not self._folder.exists(staged_path):
            self._rows.limit(0).write.parquet(f"{self._folder.path}/{staged_path}")
        self._folder.publish(staged_path, f"released/{self._released}")
        self._released += 1

    def play(self, process_stream: Callable[[DataFrame], object]) -> None:
        """Release the remaining spans, calling ``process_stream`` after each, then delete the staged copy."""
        while self.remaining:
            self.release()
            process_stream(self.stream())
        self._folder.remove()
