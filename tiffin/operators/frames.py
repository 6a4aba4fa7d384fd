"""Helpers for creating small DataFrames, collecting scalars to the driver, and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from tiffin.functions.times import EPOCH
from tiffin.schemas import to_ddl


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], fields: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    rows = list(rows)
    columns = {name: [row[idx] for row in rows] for idx, name in enumerate(fields)}
    return spark.createDataFrame(pa.table(columns), to_ddl(fields))


def max_timestamp_micros(df: DataFrame, column: str) -> int | None:
    """Return the maximum timestamp as epoch microseconds, which can represent any year, or None if there is none."""
    return df.agg(unix_micros(F.max(column))).first()[0]


def max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return ``max_timestamp_micros`` as a UTC datetime.

    Intended for the log's own timestamps; event times may be outside Python's datetime range.
    """
    max_micros = max_timestamp_micros(df, column)
    return None if max_micros is None else EPOCH + timedelta(microseconds=max_micros)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
