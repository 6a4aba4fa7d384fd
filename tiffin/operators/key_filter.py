"""Bloom filters for pre-filtering rows by key before a shuffle.

The filter is a table of at most ``_MASKS`` 64-bit words, so it can be broadcast however many keys it holds.
It has no false negatives, but its false positive rate grows as it fills, so it must be followed by an
exact join or aggregation.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tiffin.sources.scratch import materialize

_MASKS = 2**20
_BITS_PER_KEY = 4


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, plus possible false positives. Matching is null-safe."""
    key_hash = xxhash64(*(col(name).cast(df.schema[name].dataType) for name in keys))
    return (
        _marked(df, keys, _build_bloom_filter(keys_df.select(key_hash.alias("_hash"))))
        .filter("_marked")
        .drop("_marked")
    )


def split_unique_and_maybe_duplicate(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a guaranteed unique key and possible duplicates. Only key hashes are shuffled."""
    duplicate_hashes = (
        df.groupBy(xxhash64(*keys).alias("_hash")).count().filter("count > 1")
    )
    # Materialize the filter: Spark does not reuse shuffles of cached data, so each output would rebuild it.
    flagged_df = _marked(
        df, keys, materialize(_build_bloom_filter(duplicate_hashes), "repeats")
    )
    return flagged_df.filter("NOT _marked").drop("_marked"), flagged_df.filter(
        "_marked"
    ).drop("_marked")


def _build_bloom_filter(hashes_df: DataFrame) -> DataFrame:
    word_idx, mask = _word_index_and_mask()
    return hashes_df.groupBy(word_idx.alias("_number")).agg(bit_or(mask).alias("_mask"))


def _marked(df: DataFrame, keys: Sequence[str], bloom_df: DataFrame) -> DataFrame:
    """Add a boolean ``_marked`` column that is true if the row's key may be in the Bloom filter."""
    word_idx, mask = _word_index_and_mask()
    joined = df.withColumn("_hash", xxhash64(*keys)).join(
        broadcast(bloom_df), word_idx == col("_number"), "left"
    )
    return joined.withColumn(
        "_marked", zeroifnull("_mask").bitwiseAND(mask) == mask
    ).drop("_hash", *bloom_df.columns)


def _word_index_and_mask() -> tuple[Column, Column]:
    # The hash's low bits select the word, and each 6-bit group of its high bits selects a bit in that word.
    word_idx = col("_hash").bitwiseAND(_MASKS - 1)
    bit_offsets = (
        shiftright("_hash", 58 - 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    return word_idx, reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
