"""Test data builders. All ids, amounts and messages are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tiffin.schemas import (
    BRONZE_FIELDS,
    EVENT_FIELDS,
    MESSAGE_FIELDS,
    RULE_FIELDS,
    SILVER_FIELDS,
    to_ddl,
)
from tiffin.sources.extracts import BRONZE, MESSAGES, RULES, SILVER

NOON = datetime(2026, 3, 2, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_offsets = count()


def at(minutes: float = 0, hours: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(days=days, hours=hours, minutes=minutes)


def make_silver_row(
    order_id: str | None = "o1",
    status: str | None = "CREATED",
    when: datetime = NOON,
    **overrides,
) -> dict:
    """Build a Silver row with the next Kafka offset and no publish or ingestion delay."""
    return {
        "kafka_key": "r1",
        "order_id": order_id,
        "customer_id": "c1",
        "restaurant_id": "r1",
        "driver_id": None if status == "CREATED" else "d1",
        "status": status,
        "order_value_usd": 20.0,
        "eta_minutes": 30,
        "lat": 10.0,
        "lng": 20.0,
        "source": "app",
        "raw_value": "{}",
        "topic": "orders",
        "kafka_partition": 0,
        "kafka_offset": next(_offsets),
        "kafka_ts": when,
        "_ingested_at": when,
        "event_ts": when,
    } | overrides


def make_bronze_row(
    order_id: str | None = "o1",
    status: str | None = "CREATED",
    when: datetime = NOON,
    **overrides,
) -> dict:
    """Build a Bronze row: like ``make_silver_row``, with a string ``event_ts`` and raw JSON matching the columns."""
    row = make_silver_row(
        order_id, status, when, **{"event_ts": when.isoformat(), **overrides}
    )
    return {
        **row,
        "raw_value": overrides.get(
            "raw_value", json.dumps({name: row[name] for name in EVENT_FIELDS})
        ),
    }


def message(row: Mapping) -> dict:
    """Build the source Kafka message for a Bronze row."""
    key, value = (
        None if row[name] is None else row[name].encode()
        for name in ("kafka_key", "raw_value")
    )
    position = {
        "msg_partition": row["kafka_partition"],
        "msg_offset": row["kafka_offset"],
    }
    return {
        "msg_key": key,
        "msg_value": value,
        "topic": row["topic"],
        **position,
        "msg_ts": row["kafka_ts"],
    }


def make_rule(
    rule_id: int,
    table: str,
    rule_type: str,
    columns: list,
    min_value: float | None = None,
    max_value: float | None = None,
) -> dict:
    return dict(
        zip(RULE_FIELDS, (rule_id, table, rule_type, columns, min_value, max_value))
    )


def make_arrow_table(rows: Iterable[Mapping], fields: Mapping[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in fields.items()}
        ),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], fields: Mapping[str, str]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, fields), to_ddl(fields))


def make_silver_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, rows, SILVER_FIELDS)


def make_bronze_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, rows, BRONZE_FIELDS)


def add_parquet_file(
    source_dir: Path, rows: Iterable[Mapping], fields: Mapping[str, str]
) -> str:
    """Add a Parquet file to a streaming source directory and return the directory path."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, fields),
        source_dir / f"{len(list(source_dir.iterdir())):04d}.parquet",
    )
    return str(source_dir)


def write_extracts(
    data_dir: Path,
    silver: Iterable = (),
    bronze: Iterable = (),
    messages: Iterable = (),
    rules: Iterable = (),
) -> str:
    """Write the given rows as Parquet extracts in ``data_dir`` and return its path."""
    tables = {
        SILVER: make_arrow_table(silver, SILVER_FIELDS),
        BRONZE: make_arrow_table(bronze, BRONZE_FIELDS),
        MESSAGES: make_arrow_table(messages, MESSAGE_FIELDS),
        RULES: make_arrow_table(rules, RULE_FIELDS),
    }
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
