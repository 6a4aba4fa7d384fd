"""Helpers for running streaming queries: checkpoints, triggers and micro-batch idempotency keys."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tiffin.jobs.upkeep import compact_small_files
from tiffin.sources.scratch import scratch_scope
from tiffin.sources.table import Batch, Table

# Number of micro-batches between small-file compactions of a stream's output tables.
BATCHES_PER_COMPACTION = 100


def start(
    writer: DataStreamWriter, checkpoint_location: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``. If it is None, process all available input and stop."""
    configured_writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )
    return configured_writer.option("checkpointLocation", checkpoint_location).start()


def wait_for(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def batch_writer(
    df: DataFrame,
    write_fn: Callable[[DataFrame, Batch], None],
    tables: Iterable[Table] = (),
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that calls ``write_fn`` and periodically compacts ``tables``.

    Each micro-batch comes with an idempotency key, which stays the same when Spark replays an unfinished
    batch after a restart. Passing it to every table write gives exactly-once semantics. The key includes
    the query ID, which has the same lifetime as the checkpoint that tracks the batch IDs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "the streaming query's id is not visible; PYSPARK_PIN_THREAD must not be false"
            )
        with scratch_scope():
            write_fn(batch_df, Batch(query_id, batch_id))
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in tables:
                compact_small_files(table)

    return df.writeStream.foreachBatch(process_batch)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse across writes. Partitions lost with an executor are recomputed."""
    # Compression doubles the cost for data that is read back immediately. This only affects the stream's own session.
    df.sparkSession.conf.set("spark.sql.inMemoryColumnarStorage.compressed", "false")
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
