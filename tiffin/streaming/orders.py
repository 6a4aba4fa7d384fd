"""Order-level live views: current status, delivery times and overdue alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tiffin.domain import (
    ACCEPTED,
    CREATED,
    DELIVERED,
    TERMINAL_STATUSES,
    INGESTION_ORDER,
    ON_TIME_MINUTES,
    PICKED_UP,
    STEP_KEY,
    status_is,
)
from tiffin.functions.times import MINUTE, elapsed, shift_timestamp
from tiffin.operators.frames import max_timestamp, union_by_name
from tiffin.operators.joins import semi_join
from tiffin.operators.latest import get_latest_per_key
from tiffin.plans.orders import get_lifecycle_events
from tiffin.plans.silver import CHECKED_COLUMNS, get_valid_events
from tiffin.sources.scratch import materialize
from tiffin.sources.silver import REPLACED
from tiffin.sources.table import Batch
from tiffin.streaming.view import (
    INGEST_TIME_TOLERANCE,
    AppendOnlyView,
    LiveView,
    to_interval_string,
)

MAX_DELIVERY_DURATION = timedelta(hours=4)
JOIN_WINDOW_HOURS = 24
GRACE_MINUTES = 15


class OrderState(LiveView):
    """The most advanced lifecycle status of each order, computed from the Bronze stream.

    All aggregates are insensitive to arrival order and duplicates, so an order's status never regresses.
    There is no watermark, so late events are accepted and one small state row per order is kept indefinitely.
    """

    name = "order_state"
    columns = (
        *CHECKED_COLUMNS,
        "status",
        "restaurant_id",
        "driver_id",
        *INGESTION_ORDER,
    )
    keys = ("order_id",)

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        event = struct("status", "restaurant_id", "driver_id", "event_ts")
        orders = (
            get_lifecycle_events(get_valid_events(df))
            .groupBy("order_id")
            .agg(
                max_by(event, struct("step", *INGESTION_ORDER)).alias("current"),
                F.min("event_ts").alias("first_event_ts"),
                expr("bit_or(shiftleft(1, step))").alias("steps"),
            )
        )
        state = orders.select(
            "order_id",
            col("current.status").alias("current_status"),
            "current.restaurant_id",
            "current.driver_id",
            col("current.event_ts").alias("status_ts"),
            "first_event_ts",
            bit_count("steps").alias("steps_seen"),
            (~col("current.status").isin(*TERMINAL_STATUSES)).alias("is_open"),
        )
        return {self.name: self.upserter(state)}


class DeliveryTimes(AppendOnlyView):
    """Delivery duration and ETA error per order, emitted once its created and delivered events are ingested.

    Runs a stream-stream join on the Silver change feed, buffering each side for a day before eviction. A
    correction within that window appends another pair, and ``read`` returns the latest for each order.
    """

    name = "delivery_times"
    columns = (
        *STEP_KEY,
        "restaurant_id",
        "driver_id",
        "eta_minutes",
        "event_ts",
        *INGESTION_ORDER,
        REPLACED,
    )

    def derive(self, df: DataFrame) -> DataFrame:
        versioned = df.withColumns(
            {"version": struct(*INGESTION_ORDER), "corrects": isnotnull(REPLACED)}
        )
        watermarked = versioned.withWatermark(
            "_ingested_at", to_interval_string(INGEST_TIME_TOLERANCE)
        )

        def select_events(status: str, *columns: str) -> DataFrame:
            # Referencing the ingestion time prevents predicate pushdown below the watermark. Every event then
            # advances the watermark, so state is evicted even if one of the two statuses stops arriving.
            has_status = struct("status", "_ingested_at") == struct(
                lit(status).alias("status"), "_ingested_at"
            )
            common_columns = (
                "order_id",
                "event_ts",
                "_ingested_at",
                "version",
                "corrects",
            )
            return (
                watermarked.filter(has_status)
                .select(*common_columns, *columns)
                .alias(status.lower())
            )

        # The interval bounds drive state eviction and allow an extra hour, because intervals follow
        # daylight saving in the session time zone. The elapsed-time bound is exact.
        join_interval = f"INTERVAL {JOIN_WINDOW_HOURS + 1} HOURS"
        join_conditions = [
            expr("created.order_id = delivered.order_id"),
            expr(f"delivered._ingested_at >= created._ingested_at - {join_interval}"),
            expr(f"delivered._ingested_at <= created._ingested_at + {join_interval}"),
            F.abs(elapsed("created._ingested_at", "delivered._ingested_at"))
            <= JOIN_WINDOW_HOURS * 60,
        ]
        minutes = elapsed("created.event_ts", "delivered.event_ts")
        joined = select_events(CREATED, "restaurant_id", "eta_minutes").join(
            select_events(DELIVERED, "driver_id"), join_conditions
        )
        return joined.filter(
            _is_plausible_duration(minutes)
            | expr("created.corrects OR delivered.corrects")
        ).select(
            "created.order_id",
            "restaurant_id",
            "driver_id",
            col("created.event_ts").alias("created_ts"),
            col("delivered.event_ts").alias("delivered_ts"),
            "eta_minutes",
            minutes.alias("actual_minutes"),
            (minutes - col("eta_minutes")).alias("overrun_minutes"),
            array("created.version", "delivered.version").alias("versions"),
        )

    def read(self) -> DataFrame:
        latest = get_latest_per_key(super().read(), ["order_id"], ["versions"])
        return latest.filter(_is_plausible_duration(col("actual_minutes"))).drop(
            "versions"
        )


def _is_plausible_duration(minutes: Column) -> Column:
    return (minutes > 0) & (minutes <= MAX_DELIVERY_DURATION / MINUTE)


class OverdueOrders(LiveView):
    """One alert per order with no terminal event ingested by its ETA plus a grace period.

    Consumes the Silver change feed and checks deadlines against ingestion time. Created orders stay in the
    ``watched`` table until their deadline passes or a terminal event arrives; until then, a corrected ETA moves
    the deadline. Other orders still missing a created or terminal event are buffered in the ``strays`` table
    and evicted once both have arrived.
    """

    name = "overdue_orders"
    columns = (
        *STEP_KEY,
        "restaurant_id",
        "eta_minutes",
        "event_ts",
        *INGESTION_ORDER,
        REPLACED,
    )

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        return {self.name: self.batch_writer(df, self._update)}

    def _update(self, events: DataFrame, batch: Batch) -> None:
        pending_table = self.side_table("watched")
        incomplete_table = self.side_table("strays", ("order_id",))
        updates = _to_order_updates(events)
        combined = union_by_name(
            updates,
            pending_table.read_or_empty(updates),
            semi_join(incomplete_table.read_or_empty(updates), updates, ["order_id"]),
        )
        agg_exprs = (
            (F.min if name.endswith("_at") else F.max)(name).alias(name)
            for name in updates.columns[1:]
        )
        orders = materialize(combined.groupBy("order_id").agg(*agg_exprs), "orders")

        def ingested_by_deadline(column: str) -> Column:
            return (col(column) <= col("creation.due_ts")).eqNullSafe(True)

        last_status = (
            when(ingested_by_deadline("picked_up_at"), PICKED_UP)
            .when(ingested_by_deadline("accepted_at"), ACCEPTED)
            .otherwise(CREATED)
        )
        is_past_due = (
            col("creation.due_ts") < lit(max_timestamp(events, "_ingested_at"))
        ).eqNullSafe(True)
        is_pending = (
            isnotnull("created_at")
            & ~col("alerted")
            & ~ingested_by_deadline("ended_at")
        )
        alerts = orders.filter(is_pending & is_past_due).select(
            "order_id", "creation.*", last_status.alias("last_status")
        )
        self.table.append(alerts.drop("version"), batch)
        pending_table.overwrite(orders.filter(is_pending & ~is_past_due), batch)

        has_later_step = isnotnull(coalesce("accepted_at", "picked_up_at", "ended_at"))
        is_incomplete = when(isnull("created_at"), has_later_step).otherwise(
            col("alerted") & isnull("ended_at")
        )
        flagged_orders = orders.withColumn(
            "alerted", col("alerted") | is_pending & is_past_due
        )
        # Write this table last so that a retried batch still finds events that arrived before their created event.
        incomplete_table.upsert(
            flagged_orders.filter(is_incomplete), batch, removing=orders
        )


def _to_order_updates(changes: DataFrame) -> DataFrame:
    """Convert changes to order state updates, to be merged by earliest ingestion times and latest created event."""

    def get_first_ingest_time(*statuses: str) -> Column:
        return when(status_is(*statuses) & isnull(REPLACED), col("_ingested_at"))

    allowed_minutes = (
        coalesce("eta_minutes", lit(ON_TIME_MINUTES)).cast("bigint") + GRACE_MINUTES
    )
    created_event = struct(
        struct(*INGESTION_ORDER).alias("version"),
        "restaurant_id",
        col("event_ts").alias("created_ts"),
        greatest(
            "_ingested_at", shift_timestamp("event_ts", MINUTE, allowed_minutes)
        ).alias("due_ts"),
    )
    return get_lifecycle_events(changes).select(
        "order_id",
        when(status_is(CREATED), created_event).alias("creation"),
        lit(False).alias("alerted"),
        get_first_ingest_time(CREATED).alias("created_at"),
        get_first_ingest_time(ACCEPTED).alias("accepted_at"),
        get_first_ingest_time(PICKED_UP).alias("picked_up_at"),
        get_first_ingest_time(*TERMINAL_STATUSES).alias("ended_at"),
    )
