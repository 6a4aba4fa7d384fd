"""Window calculations over keys that may be too large for one task.

A plain window sorts all rows of a key in one task. Here the rows are first range-partitioned by key and
sort order into evenly sized blocks, so a hot key spans many blocks and most other keys fit in one. Each
block is windowed independently, and only a few rows per block are exchanged across block boundaries.

Rows that tie on key and sort order stay in one block, so the last sort column should be an id.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from tiffin.operators.frames import union_by_name
from tiffin.operators.joins import null_safe_join
from tiffin.sources.scratch import materialize

_BLOCK_COLUMN = "_block"


def _with_block_ids(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add block ids. Range boundaries are sampled, so the result is materialized to keep the ids stable."""
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        ),
        "blocks",
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named aggregate columns, computed per key in ascending ``order_by`` order.

    ``sums`` and ``maxima`` are cumulative and include the current row; ``totals`` are sums over
    all rows of the key. Nulls are ignored, and an empty sum is 0.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    blocks_df = _with_block_ids(df, keys, order_by)
    block_keys = [*keys, _BLOCK_COLUMN]
    exprs = {**sums, **maxima, **totals}
    agg_funcs = {name: F.max if name in maxima else F.sum for name in exprs}

    key_window = Window.partitionBy(*keys)
    preceding_blocks = key_window.orderBy(_BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_aggs_df = blocks_df.groupBy(*block_keys).agg(
        *(agg_funcs[name](exprs[name]).alias(name) for name in exprs)
    )
    carry_df = block_aggs_df.withColumns(
        {"_blocks": count("*").over(key_window)}
        | {
            f"_carried_{name}": agg_funcs[name](name).over(preceding_blocks)
            for name in (*sums, *maxima)
        }
        | {
            f"_carried_{name}": F.sum(name).over(key_window) - zeroifnull(name)
            for name in totals
        }
    )
    # Only the first and last key of a block can span multiple blocks. That bounds the broadcast to two rows
    # per shuffle partition, regardless of data size.
    boundary_df = broadcast(carry_df.filter(col("_blocks") > 1).drop("_blocks", *exprs))

    block_window = Window.partitionBy(*block_keys)
    running_window = block_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def combine_with_carry(name: str) -> Column:
        local_agg = agg_funcs[name](exprs[name]).over(
            block_window if name in totals else running_window
        )
        carry = col(f"_carried_{name}")
        return (
            greatest(local_agg, carry)
            if name in maxima
            else zeroifnull(local_agg) + zeroifnull(carry)
        )

    return null_safe_join(blocks_df, boundary_df, block_keys, "left").select(
        *df.columns, *(combine_with_carry(name).alias(name) for name in exprs)
    )


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column],
    window_size: int,
    *,
    include_current: bool,
) -> DataFrame:
    """Add rolling aggregates over the last ``window_size`` rows per key, optionally including the current row.

    For most rows, the window frame lies within their block. The first rows of a block also need the
    last rows of preceding blocks, so these boundary rows are windowed again separately:
    at most ``2 * window_size`` rows per block, regardless of skew.
    """
    frame = (1 - window_size, 0) if include_current else (-window_size, -1)
    block_window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    flagged_df = _with_block_ids(df, keys, order_by).withColumns(
        {
            "_opens": row_number().over(block_window) <= window_size,
            "_closes": lead(_BLOCK_COLUMN, window_size).over(block_window).isNull(),
        }
    )
    local_df = flagged_df.withColumns(
        {
            name: f.over(block_window.rowsBetween(*frame))
            for name, f in aggregates.items()
        }
    )
    boundary_df = flagged_df.filter(col("_opens") | col("_closes")).withColumns(
        {name: f.over(key_window.rowsBetween(*frame)) for name, f in aggregates.items()}
    )
    return union_by_name(
        local_df.filter(~col("_opens")), boundary_df.filter("_opens")
    ).select(*df.columns, *aggregates)


def with_rank(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add the 1-based row number within each key as ``place``, and the key's row count as ``places``."""
    return with_running_aggregates(
        df, keys, order_by, sums={"place": lit(1)}, totals={"places": lit(1)}
    )


def percentile_of_ranked(value_col: str, percent: int) -> Column:
    """Aggregate ``with_rank`` output to the nearest-rank percentile, at rank ceiling(percent * places / 100)."""
    return F.max(
        when(expr(f"place = (places * {percent} + 99) div 100"), col(value_col))
    )


def median_of_ranked(value_col: str) -> Column:
    """Aggregate ``with_rank`` output to the median: the middle value, or the mean of the middle two."""
    return avg(when(expr("2 * place - places BETWEEN 0 AND 2"), col(value_col)))


def with_as_of_aggregates(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add point-in-time aggregates to each event, over history rows with the same key and a strictly earlier time.

    Both inputs must have the key, time and id columns; the aggregated columns must exist only in ``history``.
    The inputs are unioned into one timeline instead of being joined, so the work is linear.
    """
    timeline = union_by_name(
        events.withColumn("_history", lit(False)),
        history.withColumn("_history", lit(True)),
    )
    aggregated_df = with_running_aggregates(
        timeline, keys, [time_col, "_history", id_col], sums=sums, maxima=maxima
    )
    return aggregated_df.filter(~col("_history")).select(
        *events.columns, *(sums or {}), *(maxima or {})
    )
