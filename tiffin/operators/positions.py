"""Filter Parquet rows by position (file and row index).

A join on the key columns finds the positions, and a second scan keeps or drops the rows at those positions.
This avoids shuffling wide rows just to check whether their key exists elsewhere, regardless of the key count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    struct,
    xxhash64,
)

from tiffin.operators.joins import fits_broadcast
from tiffin.sources.files import input_files
from tiffin.sources.scratch import materialize

_ROWS_PER_MASK = 64


def row_position() -> Column:
    """Return a row's position in a Parquet scan: a 64-bit hash of its ``file`` path and its ``row`` index."""
    return struct(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )


class Positions:
    """A set of ``row_position`` values, stored as bitmasks over consecutive rows."""

    def __init__(self, masks: DataFrame, fits: bool):
        self._masks = masks
        self._join = "broadcast" if fits else "shuffle_hash"

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> list["Positions"]:
        """Build one position set per column in a single pass over ``df``."""
        file_hash, word_idx, bit = _split_position(col("_at"))
        mask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit)).alias(
            "_mask"
        )
        unpivoted_df = df.unpivot([], list(columns), "_column", "_at")
        grouped = unpivoted_df.groupBy(
            "_column", file_hash.alias("_in_file"), word_idx.alias("_stretch")
        )
        all_masks = materialize(grouped.agg(mask), "positions")
        masks_per_column = [
            all_masks.filter(col("_column") == column).drop("_column")
            for column in columns
        ]
        # Sets that are too large to broadcast together may still fit individually.
        can_broadcast_all = len(masks_per_column) > 1 and fits_broadcast(
            all_masks.drop("_column")
        )
        return [
            cls(masks, can_broadcast_all or fits_broadcast(masks))
            for masks in masks_per_column
        ]

    def rows_of(self, scan: DataFrame) -> DataFrame:
        """Return the rows of a Parquet scan at these positions."""
        return self._joined(scan, "left_semi")

    def rest_of(self, scan: DataFrame) -> DataFrame:
        """Return the rows of a Parquet scan that are not at these positions."""
        return self._joined(scan, "left_anti")

    def in_same_files(self, scan: DataFrame) -> DataFrame:
        """Return the path, as ``_file``, of each file in a Parquet scan that contains any of these positions.

        The files are only listed; no rows are read.
        """
        listing = scan.sparkSession.read.format("binaryFile").load(input_files(scan))
        paths = listing.select(col("_metadata.file_path").alias("_file"))
        file_hashes = broadcast(self._masks.select("_in_file").distinct())
        return paths.join(
            file_hashes, xxhash64("_file") == col("_in_file"), "left_semi"
        )

    def _joined(self, scan: DataFrame, how: str) -> DataFrame:
        file_hash, word_idx, bit = _split_position(col("_at"))
        conditions = [
            file_hash == col("_in_file"),
            word_idx == col("_stretch"),
            getbit("_mask", bit) == 1,
        ]
        return (
            scan.withColumn("_at", row_position())
            .join(self._masks.hint(self._join), conditions, how)
            .drop("_at")
        )


def _split_position(position: Column) -> tuple[Column, Column, Column]:
    word_idx = call_function("div", position["row"], lit(_ROWS_PER_MASK))
    return position["file"], word_idx, (position["row"] % _ROWS_PER_MASK).cast("int")
