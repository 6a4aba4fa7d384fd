"""Streaming sources: the Kafka order topic and folders of Parquet files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiffin.schemas import MESSAGE_FIELDS, to_ddl

KAFKA_SCHEME = "kafka://"
MESSAGES_PER_TASK = 100_000
# Per-core limits on micro-batch size, so that little of a backlog is reprocessed after a failure.
BATCH_MESSAGES_PER_CORE = 500_000
BATCH_BYTES_PER_CORE = 32 * 1024**2

# Maps Kafka source columns to their names in the message archive.
_KAFKA_COLUMN_RENAMES = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_ts",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, str],
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder or glob, oldest first, about ``max_bytes_per_trigger`` per micro-batch."""
    max_bytes_per_trigger = (
        max_bytes_per_trigger
        or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return (
        spark.readStream.schema(to_ddl(fields))
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(path)
    )


def kafka_options(
    bootstrap_servers: str, topic: str | None, num_cores: int
) -> dict[str, str]:
    """Build Kafka source options that read from the earliest offset and tolerate missing offsets.

    Messages are keyed by restaurant, so a batch may be skewed towards one Kafka partition. Its
    offsets are then split into ranges that several tasks read in parallel.
    """
    if not topic:
        raise ValueError("a Kafka source needs a topic")
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
        "maxOffsetsPerTrigger": str(BATCH_MESSAGES_PER_CORE * num_cores),
    }


def as_messages(kafka_df: DataFrame) -> DataFrame:
    """Rename and select Kafka columns to match the archived message schema."""
    return kafka_df.withColumnsRenamed(_KAFKA_COLUMN_RENAMES).select(*MESSAGE_FIELDS)


def read_message_stream(
    spark: SparkSession, source: str, topic: str | None
) -> DataFrame:
    """Stream a topic's messages from ``kafka://host:port[,...]`` or from an archive folder.

    The topic is optional for an archive; without one, all archived messages are read.
    """
    if source.startswith(KAFKA_SCHEME):
        options = kafka_options(
            source.removeprefix(KAFKA_SCHEME),
            topic,
            spark.sparkContext.defaultParallelism,
        )
        return as_messages(spark.readStream.format("kafka").options(**options).load())
    messages = read_parquet_stream(spark, source, MESSAGE_FIELDS)
    return messages if topic is None else messages.filter(col("topic") == topic)
