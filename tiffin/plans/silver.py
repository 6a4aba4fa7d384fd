"""Silver layer: split Bronze into valid events and quarantined rows with rejection reasons."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull

from tiffin.domain import INGESTION_ORDER, STEP_KEY
from tiffin.functions.times import parse_iso_timestamp
from tiffin.functions.values import (
    with_optimizer_barrier,
    concat_matching_condition_names,
)
from tiffin.operators.latest import get_latest_per_key
from tiffin.schemas import EVENT_FIELDS

# Bronze columns checked by the validation rules.
CHECKED_COLUMNS = ("order_id", "customer_id", "order_value_usd", "event_ts")


def with_event_time(bronze: DataFrame) -> DataFrame:
    """Add ``event_ts_parsed``: the ``event_ts`` string as a timestamp, or null if it cannot be parsed."""
    return bronze.withColumn(
        "event_ts_parsed", with_optimizer_barrier(parse_iso_timestamp(col("event_ts")))
    )


def rejection_conditions() -> dict[str, Column]:
    """Map each rejection reason to its failure condition on the output of ``with_event_time``."""
    return {
        "null_order_id": isnull("order_id"),
        "null_customer_id": isnull("customer_id"),
        "bad_event_ts": isnull("event_ts_parsed"),
        "negative_order_value": col("order_value_usd") < 0,
        "missing_order_value": isnull("order_value_usd"),
    }


def is_rejected() -> Column:
    """Return whether a row fails any rule. Never null, so every row is either valid or quarantined."""
    return reduce(or_, rejection_conditions().values())


def get_valid_events(bronze: DataFrame) -> DataFrame:
    """Return valid rows, including duplicates, with the parsed ``event_ts`` as the last column."""
    valid_events = with_event_time(bronze).filter(~is_rejected())
    return valid_events.drop("event_ts").withColumnRenamed(
        "event_ts_parsed", "event_ts"
    )


def to_silver(
    bronze: DataFrame,
    order_by: Sequence[str] = INGESTION_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate valid events, keeping the latest row for each order step.

    Pass ``columns`` when only some non-key columns are needed, to keep the raw payload
    out of the shuffle.
    """
    valid_events = get_valid_events(bronze)
    if columns is None:
        return get_latest_per_key(valid_events, STEP_KEY, order_by)
    projected = valid_events.select(*dict.fromkeys([*STEP_KEY, *columns, *order_by]))
    return get_latest_per_key(projected, STEP_KEY, order_by).select(*STEP_KEY, *columns)


def to_quarantine(bronze: DataFrame) -> DataFrame:
    """Return rejected rows, including duplicates, with their original values and all rejection reasons."""
    is_malformed = isnotnull("raw_value") & expr(
        " AND ".join(f"{name} IS NULL" for name in EVENT_FIELDS)
    )
    reasons = concat_matching_condition_names(
        {**rejection_conditions(), "malformed_json": is_malformed}
    )
    return (
        with_event_time(bronze)
        .filter(is_rejected())
        .withColumn("_reject_reason", reasons)
    )
