"""Shared helpers for embedding operators. Vectors of different lengths are compared as if zero-padded."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite. The result is never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))
