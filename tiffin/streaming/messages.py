"""Live views on the raw message stream: retry deduplication and hot key detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    isnotnull,
    lag,
    lit,
    sha2,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from tiffin.functions.times import floor_to, shift_timestamp
from tiffin.operators.frames import max_timestamp, create_small_df, union_by_name
from tiffin.operators.joins import anti_join
from tiffin.schemas import MESSAGE_FIELDS
from tiffin.sources.scratch import materialize
from tiffin.sources.table import Batch
from tiffin.streaming.view import LiveView

DEDUP_WINDOW = timedelta(minutes=60)
_SEND_ORDER = ("msg_ts", "topic", "msg_partition", "msg_offset")
_COUNTER_FIELDS = {
    "msg_key": "binary",
    "messages": "bigint",
    "forgiven": "bigint",
    "total_messages": "bigint",
}


class DistinctMessages(LiveView):
    """Messages deduplicated in send order: one is dropped if a duplicate was sent in the preceding hour.

    A dropped duplicate resets the state TTL, so continuous retries stay suppressed. Spark's
    ``dropDuplicatesWithinWatermark`` does not do this, and does not evict state at an exact time.
    """

    name = "distinct_messages"
    columns = tuple(MESSAGE_FIELDS)

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        return {self.name: self.batch_writer(df, self._update)}

    def _update(self, messages: DataFrame, batch: Batch) -> None:
        state_table = self.side_table("memory")
        # Match duplicates by digest to keep payloads out of the shuffle key and the state.
        digest = struct(
            sha2("msg_key", 256).alias("key"), sha2("msg_value", 256).alias("value")
        )
        hashed = messages.filter(isnotnull("msg_value")).select(
            digest.alias("digest"), *_SEND_ORDER
        )
        state_updates = hashed.select("digest", col("msg_ts").alias("last_ts"))
        previous_state = state_table.read_or_empty(like=state_updates)

        # Within a tumbling window of length DEDUP_WINDOW, only the first occurrence can be kept.
        windowed = hashed.groupBy(
            "digest", floor_to("msg_ts", DEDUP_WINDOW).alias("period")
        ).agg(
            F.min(struct(*_SEND_ORDER)).alias("first"), F.max("msg_ts").alias("last_ts")
        )
        digest_window = Window.partitionBy("digest").orderBy(asc_nulls_first("period"))
        is_duplicate = col("first.msg_ts") <= shift_timestamp(
            lag("last_ts").over(digest_window), DEDUP_WINDOW
        )
        flagged = union_by_name(windowed, previous_state).withColumn(
            "silenced", is_duplicate
        )
        originals = flagged.filter("period IS NOT NULL AND silenced IS NOT TRUE")
        duplicates = materialize(
            anti_join(hashed.drop("digest"), originals.select("first.*"), _SEND_ORDER),
            "retries",
        )
        deduplicated = anti_join(messages, duplicates, _SEND_ORDER)
        decode_exprs = "string(msg_key) AS kafka_key", "string(msg_value) AS raw_value"
        self.table.append(
            deduplicated.selectExpr(
                "topic", "msg_partition", "msg_offset", "msg_ts", *decode_exprs
            ),
            batch,
        )

        max_ts = max_timestamp(messages, "msg_ts")
        if max_ts is not None:
            unexpired = union_by_name(previous_state, state_updates).filter(
                col("last_ts") >= max_ts - DEDUP_WINDOW
            )
            state_table.overwrite(
                unexpired.groupBy("digest").agg(F.max("last_ts").alias("last_ts")),
                batch,
            )


class HotKeys(LiveView):
    """Heavy-hitter message keys, detected with a fixed number of counters.

    Uses the mergeable form of the Misra-Gries summary (Agarwal et al., "Mergeable summaries",
    2012). Each batch's counts are added to the counters, the largest are kept, and the next largest
    count is subtracted from each. Regardless of arrival order, the cumulative decrement is less than
    ``1 / counters`` of all messages, and it bounds the error of every estimate.
    """

    name = "hot_message_keys"
    columns = ("msg_key",)
    counters = 1000
    hot_share = 0.01

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            self.name: self.batch_writer(df.filter(isnotnull("msg_key")), self._update)
        }

    def read(self) -> DataFrame:
        estimates = self.table.read().selectExpr(
            "string(msg_key) AS kafka_key",
            "messages + forgiven AS approx_messages",
            "total_messages",
        )
        return estimates.filter(
            col("approx_messages") / col("total_messages") >= self.hot_share
        )

    def _update(self, messages: DataFrame, batch: Batch) -> None:
        previous_state = self.table.read_or_empty(
            like=create_small_df(self.lake.spark, [], _COUNTER_FIELDS)
        )
        error_bound, total_messages = previous_state.select(
            "forgiven", "total_messages"
        ).first() or (0, 0)
        counts = union_by_name(
            messages.withColumn("messages", lit(1)),
            previous_state.select("msg_key", "messages"),
        )
        merged_counts = counts.groupBy("msg_key").agg(
            F.sum("messages").alias("messages")
        )
        top_counts = merged_counts.orderBy(desc("messages"), "msg_key").take(
            self.counters + 1
        )

        decrement = top_counts.pop().messages if len(top_counts) > self.counters else 0
        total_messages += messages.count()
        rows = [
            (key, count - decrement, error_bound + decrement, total_messages)
            for key, count in top_counts
        ]
        self.table.overwrite(
            create_small_df(self.lake.spark, rows, _COUNTER_FIELDS), batch
        )
