"""Silver history: the change feed of a pending merge, and point-in-time snapshots."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, struct, when

from tiffin.domain import INGESTION_ORDER, STEP_KEY
from tiffin.functions.values import concat_matching_condition_names
from tiffin.operators.joins import null_safe_join
from tiffin.operators.latest import get_latest_per_key
from tiffin.plans.silver import to_silver, get_valid_events

# Event payload columns. Redelivery at a new Kafka offset leaves these unchanged.
_CONTENT_COLUMNS = (
    "customer_id",
    "restaurant_id",
    "driver_id",
    "order_value_usd",
    "eta_minutes",
    "lat",
    "lng",
    "event_ts",
    "source",
)


def build_change_feed(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the order steps that merging Bronze would insert or update, with their changed columns."""
    source = to_silver(bronze, columns=_CONTENT_COLUMNS)
    target = silver.select(*STEP_KEY, struct(*_CONTENT_COLUMNS).alias("old"))
    changed_columns = concat_matching_condition_names(
        {name: ~col(name).eqNullSafe(col(f"old.{name}")) for name in _CONTENT_COLUMNS}
    )
    changes = null_safe_join(source, target, STEP_KEY, "left").select(
        *STEP_KEY,
        when(isnull("old"), "insert").otherwise("update").alias("change_type"),
        when(isnotnull("old"), changed_columns).alias("changed_columns"),
        col("old.order_value_usd").alias("old_value"),
        col("order_value_usd").alias("new_value"),
        col("old.event_ts").alias("old_event_ts"),
        col("event_ts").alias("new_event_ts"),
    )
    return changes.filter(~col("changed_columns").eqNullSafe(""))


def get_silver_as_of(bronze: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Reconstruct Silver at each timestamp (``as_of``) from the Bronze rows ingested by then."""
    output_columns = [
        "customer_id",
        "restaurant_id",
        "driver_id",
        "order_value_usd",
        "eta_minutes",
        "event_ts",
    ]
    valid_events = get_valid_events(
        bronze.filter(col("_ingested_at") <= max(timestamps))
    )
    exploded = valid_events.select(
        explode(lit(sorted(set(timestamps)))).alias("as_of"),
        *STEP_KEY,
        *output_columns,
        *INGESTION_ORDER,
    )
    snapshots = get_latest_per_key(
        exploded.filter("_ingested_at <= as_of"), ["as_of", *STEP_KEY], INGESTION_ORDER
    )
    return snapshots.select("as_of", *STEP_KEY, *output_columns, "_ingested_at")
