"""Incremental sessionization of streaming driver events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    make_interval,
    nvl2,
    session_window,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from tiffin.domain import DELIVERED, status_is
from tiffin.functions.times import SECOND, elapsed, floor_to, shift_timestamp
from tiffin.operators.frames import union_by_name
from tiffin.operators.joins import lookup_join, semi_join
from tiffin.sources.scratch import materialize
from tiffin.sources.silver import REPLACED
from tiffin.sources.table import Batch
from tiffin.streaming.view import LiveView, to_weighted_events

SESSION_GAP = timedelta(minutes=60)
SESSION_LATENESS = timedelta(hours=24)
_TOTALS = ("event_count", "deliveries", "delivered_value")


class DriverSessions(LiveView):
    """Each driver's Silver events, grouped into sessions that end after more than an hour of inactivity.

    A streaming session window would emit a session only once it is final, a day after it ended.
    Each micro-batch is merged into the stored sessions instead, so open sessions are visible immediately
    and sessions bridged by a late event are combined. A correction can also split a session, so the
    driver's sessions are recomputed from an event log, starting at the first affected session.
    """

    name = "driver_sessions"
    columns = (
        "driver_id",
        "status",
        "order_value_usd",
        "event_ts",
        "_ingested_at",
        REPLACED,
    )
    keys = ("driver_id", "session_start")

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        events = to_weighted_events(
            df, ["driver_id", "order_value_usd"], SESSION_LATENESS
        ).dropna(subset="driver_id")
        delivered_value = when(status_is(DELIVERED), col("order_value_usd")).alias(
            "delivered"
        )
        return {
            self.name: self.batch_writer(
                events.select("driver_id", "event_ts", delivered_value, "weight"),
                self._update,
            )
        }

    def _update(self, events: DataFrame, batch: Batch) -> None:
        event_log = self.side_table("events")
        event_log.append(events, batch)
        stored_sessions = retained_sessions = self.table.read_or_empty(
            like=_build_partial_sessions(events)
        )
        retractions = events.filter(col("weight") < 0)
        stale_sessions = stored_sessions.limit(0)
        if not retractions.isEmpty():
            recompute_starts = materialize(
                _find_recompute_starts(retractions, stored_sessions), "marks"
            )

            def filter_by_recompute_range(
                df: DataFrame, ts_col: str, in_range: bool
            ) -> DataFrame:
                joined = lookup_join(df, recompute_starts, ["driver_id"], [ts_col])
                return joined.filter(
                    (col(ts_col) >= col("redo_from")).eqNullSafe(True) == in_range
                ).drop("redo_from")

            recent_events = event_log.read().filter(
                col("event_ts") >= recompute_starts.agg(F.min("redo_from")).scalar()
            )
            combined_events = union_by_name(
                filter_by_recompute_range(events, "event_ts", False),
                filter_by_recompute_range(recent_events, "event_ts", True),
            )
            events = combined_events.groupBy(*events.drop("weight").columns).agg(
                F.sum("weight").alias("weight")
            )
            retained_sessions, stale_sessions = (
                filter_by_recompute_range(stored_sessions, "session_start", in_range)
                for in_range in (False, True)
            )

        partial_sessions = materialize(
            _build_partial_sessions(events.filter(col("weight") > 0)), "pieces"
        )
        is_merge_candidate = (
            col("last_event_ts")
            >= partial_sessions.agg(
                shift_timestamp(F.min("session_start"), -SESSION_GAP)
            ).scalar()
        )
        merge_candidates = semi_join(
            retained_sessions.filter(is_merge_candidate),
            partial_sessions,
            ["driver_id"],
        )
        self.table.upsert(
            _merge_sessions(union_by_name(partial_sessions, merge_candidates)),
            batch,
            removing=union_by_name(merge_candidates, stale_sessions),
        )


def _find_recompute_starts(retractions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the start of the earliest affected session for each driver with a retracted event."""
    first_retractions = retractions.groupBy("driver_id").agg(
        F.min("event_ts").alias("first_withdrawn")
    )
    affected_start = when(
        col("last_event_ts") >= col("first_withdrawn"), col("session_start")
    )
    recompute_start = F.min(least("first_withdrawn", affected_start)).alias("redo_from")
    return (
        first_retractions.join(
            semi_join(sessions, first_retractions, ["driver_id"]), "driver_id", "left"
        )
        .groupBy("driver_id")
        .agg(recompute_start)
    )


def _build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate each driver's events into tumbling windows of length ``SESSION_GAP``.

    Events in the same window always share a session, so even the busiest driver needs few partial sessions.
    """
    partial_sessions = events.groupBy(
        "driver_id", floor_to("event_ts", SESSION_GAP).alias("period")
    ).agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("last_event_ts"),
        F.sum("weight").alias("event_count"),
        F.sum(nvl2("delivered", "weight", lit(0))).alias("deliveries"),
        zeroifnull(F.sum(col("weight") * col("delivered"))).alias("delivered_value"),
    )
    return partial_sessions.drop("period")


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    gap_duration = make_interval(
        secs=elapsed(
            "session_start", shift_timestamp("last_event_ts", SESSION_GAP), SECOND
        )
    )
    sessions = partial_sessions.groupBy(
        "driver_id", session_window("session_start", gap_duration)
    ).agg(
        F.min("session_start").alias("session_start"),
        F.max("last_event_ts").alias("last_event_ts"),
        *(F.sum(name).alias(name) for name in _TOTALS),
    )
    return sessions.select(*partial_sessions.columns)
