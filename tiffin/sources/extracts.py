"""Readers for a data directory's ``<table>.parquet`` extracts, the inputs to the named queries.

Each extract may be a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession

from tiffin.schemas import (
    BRONZE_FIELDS,
    MESSAGE_FIELDS,
    RULE_FIELDS,
    SILVER_FIELDS,
    to_ddl,
)
from tiffin.sources.lake import Lake
from tiffin.sources.streams import read_parquet_stream

MESSAGES = "order_messages"
BRONZE = "bronze_orders"
SILVER = "silver_orders"
RULES = "quality_rules"

_FIELDS = {
    MESSAGES: MESSAGE_FIELDS,
    BRONZE: BRONZE_FIELDS,
    SILVER: SILVER_FIELDS,
    RULES: RULE_FIELDS,
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an extract with its declared schema."""
    return spark.read.schema(to_ddl(_FIELDS[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with the Silver extract registered as its Silver table."""
    lake = Lake.scratch(spark)
    lake.silver.adopt(f"{data_dir}/{SILVER}.parquet", SILVER_FIELDS)
    return lake


def stream_path(data_dir: str, table: str) -> str:
    """Return the extract's path as a glob, since streaming sources do not accept a single file path."""
    return f"{data_dir}/{{{table}.parquet}}"


def stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an extract as a stream, with no ordering guarantee."""
    return read_parquet_stream(spark, stream_path(data_dir, table), _FIELDS[table])
