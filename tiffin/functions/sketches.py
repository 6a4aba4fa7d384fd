"""Bounded-size sketches. Each task partially aggregates its own rows, so hot keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

# 2^14 registers: at most 16 KiB per sketch, and a standard error below 1%.
HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of the column's non-null values, which can be stored and merged.

    Values are hashed first because the sketch supports few input types and ignores empty strings.
    """
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_LG_CONFIG_K)


def approx_percentiles(column: str, percents: Sequence[int]) -> list[Column]:
    """Return approximate percentiles named ``p<percent>_<column>``, all computed from one sketch."""
    estimates = percentile_approx(
        column, [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percent}_{column}")
        for index, percent in enumerate(percents)
    ]
