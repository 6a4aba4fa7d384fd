"""Near-real-time metrics per restaurant and per sender, available between batch refreshes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    max_by,
    size,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tiffin.domain import CANCELED, INGESTION_ORDER, STEP_KEY, status_is
from tiffin.functions.times import DAY, period_number, shift_timestamp
from tiffin.functions.values import sum_where
from tiffin.operators.frames import union_by_name
from tiffin.operators.joins import semi_join, anti_join
from tiffin.plans.gold import HOUR_KEY, hourly_metrics, with_hour
from tiffin.plans.silver import (
    CHECKED_COLUMNS,
    rejection_conditions,
    is_rejected,
    get_valid_events,
    with_event_time,
)
from tiffin.schemas import SILVER_FIELDS
from tiffin.sources.scratch import materialize
from tiffin.sources.silver import CHANGE_FIELDS
from tiffin.sources.table import Batch
from tiffin.streaming.view import (
    INGEST_TIME_TOLERANCE,
    AppendOnlyView,
    LiveView,
    to_interval_string,
    to_weighted_events,
)

CANCEL_RATE_LATENESS = timedelta(hours=2)


class HourlyMetrics(LiveView):
    """Gold hourly metrics, maintained incrementally from the Bronze stream.

    A correction can arrive at any time and move an event to another hour or restaurant. Spark's keyed state
    holds the latest row for each order step and all of its event dates. A side table stores the same rows
    partitioned by day, and each batch uses it to recompute the current and previous hours of the changed steps.
    A batch therefore reads only the affected partitions, and as nothing is subtracted, no rounding error accumulates.
    """

    name = "restaurant_ops_metrics"
    columns = (
        *CHECKED_COLUMNS,
        "status",
        "restaurant_id",
        "eta_minutes",
        *INGESTION_ORDER,
    )
    keys = HOUR_KEY
    partition_by = "day"

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        metric_inputs = struct(
            "restaurant_id", "event_ts", "order_value_usd", "eta_minutes"
        )
        latest_steps = (
            get_valid_events(df)
            .groupBy(*STEP_KEY)
            .agg(
                max_by(metric_inputs, struct(*INGESTION_ORDER)).alias("current"),
                collect_set(period_number("event_ts", DAY)).alias("days"),
            )
        )
        updates = with_hour(latest_steps.select(*STEP_KEY, "current.*", "days"))
        return {
            self.name: self.batch_writer(updates, self._update).outputMode("update")
        }

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def _update(self, updates: DataFrame, batch: Batch) -> None:
        # Steps seen on multiple days go to the null partition; otherwise a placeholder ID would touch all those days.
        updates = materialize(
            updates.withColumn("day", when(size("days") == 1, col("days")[0])),
            "changed",
        )
        steps_table = self.side_table("steps", STEP_KEY, partition_by="day")
        existing = steps_table.read_or_empty(like=updates.drop("days"))
        step_day_filter = _date_partition_filter(
            anti_join(updates, existing.filter(isnull("day")), STEP_KEY),
            explode("days"),
        )
        preimages = semi_join(existing.filter(step_day_filter), updates, STEP_KEY)

        affected_hours = materialize(
            union_by_name(preimages, updates).select(*HOUR_KEY).distinct(), "touched"
        )
        day = period_number("window_start", DAY)
        affected_day_filter = _date_partition_filter(affected_hours, day)
        unchanged = anti_join(
            semi_join(existing.filter(affected_day_filter), affected_hours, HOUR_KEY),
            updates,
            STEP_KEY,
        )
        metrics = hourly_metrics(union_by_name(unchanged, updates)).withColumn(
            "day", day
        )
        # Write the steps table last so that a retried batch can still find the steps' previous hours.
        self.table.upsert(
            metrics, batch, removing=affected_hours, within=affected_day_filter
        )
        steps_table.upsert(updates.drop("days"), batch, within=step_day_filter)


def _date_partition_filter(df: DataFrame, day: Column) -> Column:
    """Build a partition filter that matches the days in ``df`` and the null partition."""
    return isnull("day") | col("day").isin(
        [day_number for (day_number,) in df.select(day).distinct().collect()]
    )


class TooLateEvents(AppendOnlyView):
    """Silver events that exceed the allowed lateness of the sliding cancel rate."""

    name = "too_late_events"
    columns = tuple(SILVER_FIELDS)

    def derive(self, df: DataFrame) -> DataFrame:
        return df.filter(
            col("_ingested_at") > shift_timestamp("event_ts", CANCEL_RATE_LATENESS)
        ).select(*self.columns)


class SlidingCancelRate(LiveView):
    """Cancel rate per restaurant over a one-hour window sliding every 15 minutes, with an alert flag.

    Consumes the Silver change feed and routes late events to ``TooLateEvents``. A correction retracts
    the replaced event from any of its windows that are still open.
    """

    name = "sliding_cancel_rate"
    columns = tuple(CHANGE_FIELDS)
    keys = HOUR_KEY

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        delay = to_interval_string(CANCEL_RATE_LATENESS + INGEST_TIME_TOLERANCE)
        events = to_weighted_events(
            df, ["restaurant_id"], CANCEL_RATE_LATENESS
        ).withWatermark("event_ts", delay)
        # Clock skew in a single sender could advance the watermark past on-time rows. Spark uses the
        # minimum of a query's watermarks, so an empty branch caps it based on ingestion time.
        ingest_times = df.select(col("_ingested_at").alias("event_ts")).withWatermark(
            "event_ts", delay
        )
        watermarked = union_by_name(events, ingest_times.filter(isnull("event_ts")))

        counts = watermarked.groupBy(
            "restaurant_id", window("event_ts", "60 minutes", "15 minutes")
        ).agg(
            F.sum("weight").alias("order_count"),
            sum_where(status_is(CANCELED), "weight").alias("canceled_count"),
        )
        cancel_rates = counts.selectExpr(
            "restaurant_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "order_count",
            "canceled_count",
            "try_divide(canceled_count, order_count) AS cancel_rate",
            "canceled_count >= 2 AND cancel_rate >= 0.25 AS alert",
        )
        return {
            self.name: self.upserter(cancel_rates),
            **TooLateEvents(self.lake).writers(df),
        }

    def read(self) -> DataFrame:
        return self.table.read().filter(col("order_count") > 0)


class RejectMonitor(LiveView):
    """Counts of Bronze rows failing each validation rule, per sender and ingestion hour, with an alert on spikes."""

    name = "rejects_by_sender"
    columns = (*CHECKED_COLUMNS, "source", "_ingested_at")
    keys = ("window_start", "source")

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        watermarked = with_event_time(df).withWatermark(
            "_ingested_at", to_interval_string(INGEST_TIME_TOLERANCE)
        )
        counts = watermarked.groupBy(window("_ingested_at", "1 hour"), "source").agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(rule)
                for rule, condition in rejection_conditions().items()
            ),
            count_if(is_rejected()).alias("rejected_rows"),
        )
        reject_rates = counts.selectExpr(
            "window.start AS window_start",
            "* EXCEPT (window)",
            "rejected_rows / row_count AS reject_rate",
            "rejected_rows >= 3 AND reject_rate >= 0.25 AS alert",
        )
        return {self.name: self.upserter(reject_rates)}
