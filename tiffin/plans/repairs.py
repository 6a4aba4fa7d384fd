"""Repairs for quarantined rows with known data quality issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    timestamp_millis,
    when,
)

from tiffin.functions.values import concat_matching_condition_names
from tiffin.operators.joins import lookup_join
from tiffin.plans.silver import is_rejected
from tiffin.schemas import SILVER_FIELDS
from tiffin.sources.scratch import materialize

# Maps each repair to the column it fills.
_REPAIRED_COLUMNS = {
    "epoch_time": "event_ts_parsed",
    "sibling_customer": "customer_id",
    "sibling_value": "order_value_usd",
}
# Columns used to salt the join when many rows share a placeholder order ID.
_SALT_SOURCE_COLUMNS = ("kafka_offset", "customer_id", "order_value_usd")


def with_repair_values(rejected: DataFrame, valid_events: DataFrame) -> DataFrame:
    """Deduplicate rejected rows and add one column per repair, holding the fill value where it applies.

    ``epoch_time`` parses a 13-digit event time as epoch milliseconds. ``sibling_customer`` and
    ``sibling_value`` fill nulls from the same order's valid events, if they all have the same value.
    """

    def unique_value_or_null(column: str) -> Column:
        return when(F.min(column) == F.max(column), F.min(column))

    rejected = materialize(rejected.distinct(), "rejected")
    sibling_events = lookup_join(
        valid_events,
        rejected.select("order_id").distinct(),
        ["order_id"],
        _SALT_SOURCE_COLUMNS,
        "inner",
    )
    fill_values = sibling_events.groupBy("order_id").agg(
        unique_value_or_null("customer_id").alias("sibling_customer"),
        unique_value_or_null("order_value_usd").alias("sibling_value"),
    )
    epoch_millis = when(
        col("event_ts").rlike(r"\A[0-9]{13}\z"), col("event_ts").try_cast("bigint")
    )
    candidates = lookup_join(
        rejected,
        materialize(fill_values, "siblings"),
        ["order_id"],
        _SALT_SOURCE_COLUMNS,
    ).withColumn("epoch_time", timestamp_millis(epoch_millis))
    return candidates.select(*rejected.columns, *_REPAIRED_COLUMNS).withColumns(
        {
            repair: when(isnull(column), col(repair))
            for repair, column in _REPAIRED_COLUMNS.items()
        }
    )


def apply_repairs_and_split(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the repairs from ``with_repair_values`` and return the recovered and still-rejected rows.

    Recovered rows have the Silver columns and the names of the applied ``repairs``; rejected rows are unchanged.
    """
    original_columns = [
        name for name in candidates.columns if name not in _REPAIRED_COLUMNS
    ]
    repaired = candidates.withColumns(
        {
            column: coalesce(column, repair)
            for repair, column in _REPAIRED_COLUMNS.items()
        }
        | {
            "repairs": concat_matching_condition_names(
                {repair: isnotnull(repair) for repair in _REPAIRED_COLUMNS}
            )
        }
        | {"original": struct(*original_columns)}
    )
    recovered = repaired.filter(~is_rejected()).withColumn(
        "event_ts", col("event_ts_parsed")
    )
    return recovered.select(*SILVER_FIELDS, "repairs"), repaired.filter(
        is_rejected()
    ).select("original.*")
