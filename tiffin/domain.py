"""Order lifecycle definitions and business constants shared by all layers."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit

# Order statuses, in lifecycle order. When event timestamps tie, the later status counts as newer.
CREATED = "CREATED"
ACCEPTED = "ACCEPTED"
PICKED_UP = "PICKED_UP"
DELIVERED = "DELIVERED"
CANCELED = "CANCELED"
LIFECYCLE = (CREATED, ACCEPTED, PICKED_UP, DELIVERED, CANCELED)

DELIVERY_SEQUENCE = (CREATED, ACCEPTED, PICKED_UP, DELIVERED)
OPEN_STATUSES = (CREATED, ACCEPTED, PICKED_UP)
TERMINAL_STATUSES = (DELIVERED, CANCELED)
DRIVER_ACTIVE_STATUSES = (ACCEPTED, PICKED_UP)
RESTAURANT_OPEN_STATUSES = (CREATED, ACCEPTED)

# Rolling on-time rate settings: the maximum quoted ETA that counts as on time, the lookback window
# in deliveries, and the default rate for a restaurant with no history.
ON_TIME_MINUTES = 45
ON_TIME_LOOKBACK_ROWS = 49
DEFAULT_ON_TIME_RATE = 0.8

# Silver has one row per order and status.
STEP_KEY = ("order_id", "status")
KAFKA_POSITION_COLUMNS = ("topic", "kafka_partition", "kafka_offset")

# Sort keys for selecting the latest record per STEP_KEY, by ingestion time or by event time.
INGESTION_ORDER = ("_ingested_at", "kafka_ts", *KAFKA_POSITION_COLUMNS)
EVENT_ORDER = ("event_ts", *INGESTION_ORDER)


def status_is(*statuses: str) -> Column:
    """Return whether the row's status exactly matches one of ``statuses``, or null if the status is null."""
    return col("status").isin(*statuses)


def lifecycle_rank() -> Column:
    """Return the 1-based position of the row's status in the lifecycle, or 0 for an unknown status."""
    return array_position(lit(list(LIFECYCLE)), col("status")).cast("int")


def quoted_on_time() -> Column:
    """Return 1 if the quoted ETA is within the on-time threshold, 0 if not, or null if the ETA is null."""
    return (col("eta_minutes") <= ON_TIME_MINUTES).cast("int")
