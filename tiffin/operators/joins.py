"""Joins that tolerate skewed keys.

A side is broadcast only if its measured size is small enough; otherwise it is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tiffin.operators.frames import union_by_name

BROADCAST_BYTES = 64 * 1024**2
# A key with fewer rows than this is never worth salting.
MIN_ROWS_PER_SALT = 100
_BYTES_PER_FIELD = 16
_SALT_COLUMN = "_salt"


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join using null-safe key equality, keeping the left side's key columns.

    Spark reshuffles both sides for null-safe keys, even a side that was just grouped by them.
    This plan shape lets adaptive query execution split skewed partitions.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    if extra_condition is not None:
        conditions.append(extra_condition)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have a null-safe key match in ``right``."""
    return null_safe_join(left, right.select(*keys), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have no null-safe key match in ``right``."""
    return null_safe_join(left, right.select(*keys), keys, "left_anti")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` takes at most ``BROADCAST_BYTES`` in memory. Scans its variable-width columns once."""

    def estimate_field_bytes(field: StructField) -> Column:
        value = df[field.name]
        if not isinstance(field.dataType, AtomicType):
            value = to_json(value)
        elif not isinstance(field.dataType, StringType | BinaryType):
            return lit(_BYTES_PER_FIELD)
        return zeroifnull(octet_length(value)) + _BYTES_PER_FIELD

    (size_bytes,) = df.agg(
        zeroifnull(F.sum(sum(map(estimate_field_bytes, df.schema))))
    ).first()
    return size_bytes <= BROADCAST_BYTES


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    *,
    fits: bool | None = None,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table with few rows per key. Null keys never match.

    Broadcasts the lookup table if it is small enough, which avoids shuffling the facts, and otherwise uses
    ``salted_join``. Unless ``fits`` is given, the lookup table is measured first, so it should be materialized.
    """
    if fits_broadcast(lookup_df) if fits is None else fits:
        return fact_df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(fact_df, lookup_df, keys, spread_by, how, counted_in)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys to keep partitions balanced.

    Fact rows are first counted per key, and each key gets one salt per average partition's worth of rows.
    Facts are assigned a salt by hashing the ``spread_by`` columns, and only the lookup rows of hot keys
    are replicated. Facts with a null key never match and bypass the join.

    This scans the facts several times. If they are expensive to compute, pass a cheaper DataFrame with the
    same keys as ``counted_in``; the facts are then scanned once, and null is salted like any other key.
    """
    if counted_in is None:
        has_null_key = greatest(lit(False), *map(isnull, keys))
        non_null_df = fact_df.filter(~has_null_key)
        joined_df = salted_join(
            non_null_df, lookup_df, keys, spread_by, how, counted_in=non_null_df
        )
        return (
            union_by_name(joined_df, fact_df.filter(has_null_key))
            if how == "left"
            else joined_df
        )

    salts = _SaltCounts(counted_in, keys)
    # Force a sort-merge join: Spark's size estimate ignores compression and replication, so it might broadcast.
    return (
        salts.dealt(fact_df, spread_by)
        .join(salts.repeated(lookup_df).hint("merge"), [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def nested_lookup_join(
    fact_df: DataFrame,
    group_df: DataFrame,
    member_df: DataFrame,
    group_key: str,
    member_key: str,
    counted_in: DataFrame,
) -> DataFrame:
    """Left-join facts to two lookups in one shuffle: one unique per group, the other per (group, member).

    Joining on the two different keys would take two shuffles. Instead, the three inputs are salted as in
    ``salted_join`` and unioned, and window functions copy the lookup columns onto the facts.
    Lookup keys must not be null.
    """
    salts = _SaltCounts(counted_in, [group_key])
    facts_and_members = union_by_name(fact_df.withColumn("_fact", lit(True)), member_df)
    df = union_by_name(
        salts.dealt(facts_and_members, [member_key]), salts.repeated(group_df)
    )
    # Nulls sort first, so a group row (null member) leads its partition and a member row (null _fact) its facts.
    for lookup_df, window in (
        (
            group_df,
            Window.partitionBy(group_key, _SALT_COLUMN).orderBy(member_key, "_fact"),
        ),
        (
            member_df,
            Window.partitionBy(group_key, _SALT_COLUMN, member_key).orderBy("_fact"),
        ),
    ):
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        df = df.withColumns(
            {
                name: first(name).over(frame)
                for name in lookup_df.drop(group_key, member_key).columns
            }
        )
    return df.filter("_fact").drop("_fact", _SALT_COLUMN)


class _SaltCounts:
    """The number of salts per key: its row count divided by the average partition size, rounded up."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._key = xxhash64(
            *(col(name).cast(df.schema[name].dataType) for name in keys)
        )
        counts = df.groupBy(self._key.alias("_hot_key")).agg(count("*").alias("_rows"))
        rows_per_partition = counts.agg(
            F.sum("_rows")
        ).scalar() / get_shuffle_partitions(df.sparkSession)
        num_salts = ceil(
            col("_rows") / greatest(rows_per_partition, lit(MIN_ROWS_PER_SALT))
        ).alias("_salts")
        # There are always fewer hot keys than partitions, which bounds the size of this broadcast.
        self._hot = df.sparkSession.createDataFrame(
            counts.select("_hot_key", num_salts).filter("_salts > 1").toArrow()
        )
        self._count = coalesce("_salts", lit(1))

    def dealt(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        return self._with_salt(df, pmod(xxhash64(*spread_by), self._count))

    def repeated(self, df: DataFrame) -> DataFrame:
        return self._with_salt(df, explode(sequence(lit(0), self._count - 1)))

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(broadcast(self._hot), self._key == col("_hot_key"), "left")
        return joined_df.withColumn(_SALT_COLUMN, salt).drop("_hot_key", "_salts")
