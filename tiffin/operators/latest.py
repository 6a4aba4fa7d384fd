"""Select the latest rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, max_by, row_number, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregation rather than a window, so each task shuffles only one row per key, even for hot keys.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n`` rows with the highest ``order_by`` values for each key.

    Spark applies a small row number limit both before and after the shuffle, so each task
    shuffles at most ``n`` rows for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*(desc(name) for name in order_by))
    ranked_df = df.withColumn("_place", row_number().over(window))
    return ranked_df.filter(col("_place") <= n).drop("_place")
