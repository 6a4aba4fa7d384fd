"""Column helpers for numeric values and labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    when,
)


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap an expensive expression so the optimizer cannot inline it into downstream filters."""
    return explode(array(value))


def round_stable(value: Column, decimals: int) -> Column:
    """Round half away from zero, treating values within 5e-10 of a midpoint as ties.

    A floating-point mean can fall just above or below the midpoint depending on summation order.
    Without the inner rounding, a published metric could differ between runs on the same data.
    """
    return F.round(F.round(value, 9), decimals)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the conditions that the row matches, as an array in the given order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def concat_matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that the row matches; empty if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum a value over the rows that match a condition, returning 0 if there are none."""
    return coalesce(
        F.sum(when(condition, col(value) if isinstance(value, str) else value)), lit(0)
    )
