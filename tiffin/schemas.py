"""Schemas for messages, events, Bronze, Silver and quality rules, as mappings from column name to SQL type."""

from collections.abc import Mapping

MESSAGE_FIELDS = {
    "msg_key": "binary",
    "msg_value": "binary",
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_ts": "timestamp",
}

# Schema of an order event's JSON payload, as declared by its producers.
EVENT_FIELDS = {
    "order_id": "string",
    "customer_id": "string",
    "restaurant_id": "string",
    "driver_id": "string",
    "status": "string",
    "order_value_usd": "double",
    "eta_minutes": "int",
    "lat": "double",
    "lng": "double",
    "event_ts": "string",
    "source": "string",
}

BRONZE_FIELDS = {
    "kafka_key": "string",
    **EVENT_FIELDS,
    "raw_value": "string",
    "topic": "string",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "kafka_ts": "timestamp",
    "_ingested_at": "timestamp",
}

SILVER_FIELDS = {
    **{
        name: data_type
        for name, data_type in BRONZE_FIELDS.items()
        if name != "event_ts"
    },
    "event_ts": "timestamp",
}

RULE_FIELDS = {
    "rule_id": "bigint",
    "table_name": "string",
    "check_kind": "string",
    "column_names": "array<string>",
    "min_value": "double",
    "max_value": "double",
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Format the fields as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
