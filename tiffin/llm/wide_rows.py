"""Process a narrow projection of rows that have no reliable key, without carrying their large text columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from tiffin.operators.joins import fits_broadcast
from tiffin.sources.scratch import materialize


class WideRows:
    """A materialized DataFrame with a surrogate row id for joining results back."""

    def __init__(self, df: DataFrame, scratch_name: str):
        self._names = df.columns
        # Rename columns by position to avoid name collisions with added columns.
        positional_df = df.toDF(*(f"_{i}" for i in range(len(self._names))))
        self._numbered = materialize(
            positional_df.withColumn("row", monotonically_increasing_id()), scratch_name
        )

    def narrow(self, **columns: Column) -> DataFrame:
        """Select the ``row`` id and the given expressions over the original columns."""
        row_id_col = "_" * max(map(len, self._names)) + "row"
        named_df = self._numbered.toDF(*self._names, row_id_col)
        return named_df.select(
            col(row_id_col).alias("row"),
            *(column.alias(name) for name, column in columns.items()),
        )

    def attach(self, results: DataFrame, how: str) -> DataFrame:
        """Join results to the original rows on ``row``. Result columns replace columns of the same name."""
        results = materialize(results, "results")
        result_cols = [name for name in results.columns if name != "row"]
        original_cols = [
            col(f"_{i}").alias(name)
            for i, name in enumerate(self._names)
            if name.lower() not in result_cols
        ]
        build_side = results.hint(
            "broadcast" if fits_broadcast(results) else "shuffle_hash"
        )
        return self._numbered.join(build_side, "row", how).select(
            *original_cols, *result_cols
        )
