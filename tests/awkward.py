"""Generate a dataset dense in edge cases. All data is synthetic, including the corrupted text.

Timestamps fall on a five-minute grid around a few midnights, so ties and exact boundary values are frequent.
The data is skewed: one restaurant, one driver and one placeholder order each account for a large share of the rows.
"""

from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

from tests.builders import (
    at,
    make_silver_row,
    make_bronze_row,
    message,
    make_rule,
    write_extracts,
)
from tiffin.domain import LIFECYCLE
from tiffin.schemas import EVENT_FIELDS
from tiffin.sources.extracts import BRONZE, SILVER

_RESTAURANTS = ["hot"] * 6 + [
    "r1",
    "r2",
    "R1",
    " r1",
    "",
    "é",
    "😀",
    "ﬁ",
    "same",
    "a:b",
    None,
]
_DRIVERS = ["busy"] * 4 + ["d1", "d2", "d3", "D1 ", "", "same", None]
_CUSTOMERS = [*(f"c{n}" for n in range(25)), "", "C1"]
_INVALID_STATUSES = [None, "created", " CREATED", "CANCELLED", "REFUNDED"]
_ETA_MINUTES = [15, 30, 45, 45, 46, 60, 0, -1, 240, None]
_INGESTION_DELAYS = [0] * 12 + [5, 60, 120, 125, 1440, 1445, 3000, -30]
_STEP_MINUTES = [0, 5, 5, 10, 10, 15, 30, 60, 65, 240, -5]
_COORDINATES = [(10.0, 20.0)] * 3 + [
    (-0.01, -0.01),
    (45.0, 179.98),
    (45.0, -180.0),
    (89.97, 10.0),
    (89.97, -170.0),
]
_INVALID_COORDINATES = [(0.0, 0.0), (999.0, 20.0), (None, 20.0), (None, None)]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2026-02-30T10:00:00Z",
    "23/03/2026 10:00",
    "1774303812365",
    "177430381236",
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "plain text",
    '{"order_id": "cut',
    '{"order_id": "o1"} x',
    "17",
]
_EXTRA_FIELDS = [
    '"tip_usd": 2.5',
    '"tip_usd": "2.5"',
    '"tip_usd": 3',
    '"note": " a \\"b\\"\\n\\u00e9 } "',
    '"note": null',
    '"device": {"build": 7, "note": "inner", "tip_usd": 9}',
    '"device": {"build": 7.5}',
    '"device": "none", "basket": [1, "2", {}]',
    '"contactless": true',
]

RULES = [
    make_rule(1, SILVER, "not_null", ["order_id"]),
    make_rule(2, SILVER, "not_null", ["status"]),
    make_rule(3, SILVER, "unique", ["order_id", "status"]),
    make_rule(4, BRONZE, "unique", ["status", "order_id", "status"]),
    make_rule(5, BRONZE, "unique", ["driver_id"]),
    make_rule(6, SILVER, "between", ["eta_minutes"], 0.5, 45.0),
    make_rule(7, BRONZE, "between", ["order_value_usd"], None, 10000.0),
    make_rule(8, BRONZE, "between", ["lat"]),
    make_rule(9, SILVER, "freshness", ["event_ts"], None, 60.0),
    make_rule(10, BRONZE, "freshness", ["kafka_ts"], None, -1.0),
    make_rule(11, BRONZE, "freshness", ["event_ts"], None, 60.0),
    make_rule(12, SILVER, "freshness", ["event_ts"]),
    make_rule(13, SILVER, "between", ["status"], 0.0, 1.0),
    make_rule(14, SILVER, "not_null", ["order_id", "status"]),
    make_rule(15, SILVER, "not_null", ["ORDER_ID"]),
    make_rule(16, SILVER, "unique", []),
    make_rule(17, SILVER, "unique", ["order_id", None]),
    make_rule(18, SILVER, "sorted", ["order_id"]),
    make_rule(19, "gold_orders", "not_null", ["order_id"]),
]


def write_edge_case_extracts(data_dir: Path, seed: int) -> str:
    rng = Random(seed)
    silver = [
        row
        for n in range(400)
        for row in _generate_order_events(
            rng, f"o{n}", rng.choice([0, 1, 6, 7, 13, 14, 18, 19])
        )
    ]
    silver += [
        *_generate_order_events(rng, "", 7),
        make_silver_row("last", when=at(days=23), restaurant_id="alone"),
    ]

    new_events = [
        row
        for n in range(120)
        for row in _generate_order_events(rng, f"n{n}", rng.choice([21, 23, 26, 29]))
    ]
    corrections = [
        _make_correction(rng, row) for row in rng.choices(silver + new_events, k=200)
    ]
    placeholders = [
        row | {"order_id": "pending"} for row in rng.choices(new_events, k=250)
    ]
    bronze = [
        _to_bronze_row(rng, row)
        for row in [
            *new_events,
            *corrections,
            *placeholders,
            make_silver_row("last", when=at(days=34)),
        ]
    ]
    bronze += [_make_redelivery(rng, row) for row in rng.choices(bronze, k=150)]
    bronze = _assign_offsets(
        rng, [*bronze, make_bronze_row("closing", when=at(days=35))]
    )

    messages = [message(row) for row in bronze]
    duplicates = rng.choices(bronze, k=60)
    bronze += duplicates[:30] + [
        row | {"_ingested_at": row["_ingested_at"] + timedelta(hours=3)}
        for row in duplicates[30:]
    ]
    rng.shuffle(bronze)
    return write_extracts(data_dir, silver, bronze, messages, RULES)


def _generate_order_events(rng: Random, order_id: str, day: int) -> list[dict]:
    statuses = [
        status
        for status, probability in zip(LIFECYCLE, (0.9, 0.8, 0.8, 0.75, 0.2))
        if rng.random() < probability
    ]
    statuses += [status for status in _INVALID_STATUSES if rng.random() < 0.03]
    id_choices = {
        "restaurant_id": _RESTAURANTS,
        "driver_id": _DRIVERS,
        "customer_id": _CUSTOMERS,
    }
    entity_ids = {name: rng.choice(choices) for name, choices in id_choices.items()}
    base_lat, base_lng = rng.choice(_COORDINATES)
    order_value = rng.choice([0.0, 10000.0, 12.5, 12.51, 20.0, 33.33])
    grid_ts = at(days=day, hours=10, minutes=5 * rng.randrange(48))

    rows = []
    for status in statuses:
        grid_ts += timedelta(minutes=rng.choice(_STEP_MINUTES))
        event_ts = grid_ts + timedelta(microseconds=rng.choice([0] * 8 + [1, -1]))
        position = (
            base_lat + rng.randrange(4) * 0.007,
            base_lng + rng.randrange(3) * 0.009,
        )
        lat, lng = rng.choice(_INVALID_COORDINATES) if rng.random() < 0.1 else position
        overrides = {
            name: rng.choice(choices)
            for name, choices in id_choices.items()
            if rng.random() < 0.08
        }
        arrival_ts = grid_ts + timedelta(minutes=rng.choice(_INGESTION_DELAYS))
        details = {
            "order_value_usd": order_value,
            "eta_minutes": rng.choice(_ETA_MINUTES),
            "lat": lat,
            "lng": lng,
        }
        timestamps = {"kafka_ts": arrival_ts, "_ingested_at": arrival_ts}
        rows.append(
            make_silver_row(
                order_id,
                status,
                event_ts,
                **entity_ids | overrides,
                **details,
                **timestamps,
            )
        )
    return rows


def _make_correction(rng: Random, row: dict) -> dict:
    """Return a resent copy of the event with a new arrival time and possibly modified fields."""
    overrides = rng.choice(
        [
            {},
            {"restaurant_id": rng.choice(_RESTAURANTS)},
            {"eta_minutes": None, "source": None},
            {
                "event_ts": row["event_ts"]
                + timedelta(minutes=rng.choice([-1500, -60, 5, 60]))
            },
        ]
    )
    arrival_ts = at(
        days=rng.choice([22, 23, 26]), hours=7, minutes=5 * rng.randrange(-3, 3)
    )
    return row | overrides | {"kafka_ts": arrival_ts, "_ingested_at": arrival_ts}


def _to_bronze_row(rng: Random, row: dict) -> dict:
    """Convert an event to a Bronze row, occasionally injecting invalid values, a malformed payload or extra fields."""
    invalid_values = {
        "order_id": [None],
        "customer_id": [None],
        "order_value_usd": [None, -0.01],
        "event_ts": _INVALID_TIMESTAMPS,
    }
    overrides = {
        name: rng.choice(values)
        for name, values in invalid_values.items()
        if rng.random() < 0.04
    }
    fields = {
        **row,
        "event_ts": _format_timestamp(rng, row["event_ts"]),
        "kafka_key": row["restaurant_id"],
        **overrides,
    }
    bronze_row = make_bronze_row(
        **{name: value for name, value in fields.items() if name != "raw_value"}
    )
    if rng.random() < 0.04:
        return (
            bronze_row
            | dict.fromkeys(EVENT_FIELDS)
            | {"raw_value": rng.choice(_MALFORMED_PAYLOADS)}
        )
    if rng.random() < 0.3:
        return bronze_row | {
            "raw_value": f"{bronze_row['raw_value'][:-1]}, {rng.choice(_EXTRA_FIELDS)}}}"
        }
    return bronze_row


def _format_timestamp(rng: Random, timestamp: datetime) -> str:
    variants = [
        timestamp.isoformat(),
        timestamp.isoformat().replace("+00:00", "Z"),
        timestamp.astimezone(timezone(timedelta(hours=5, minutes=30))).isoformat(),
        timestamp.astimezone(timezone(timedelta(hours=-8))).isoformat(),
        f" {timestamp.replace(tzinfo=None).isoformat(' ')} ",
    ]
    return rng.choice(variants)


def _make_redelivery(rng: Random, row: dict) -> dict:
    delay = timedelta(minutes=rng.choice([0, 5, 55, 60, 65, 120]))
    return row | {
        "kafka_ts": row["kafka_ts"] + delay,
        "_ingested_at": row["_ingested_at"] + delay,
    }


def _assign_offsets(rng: Random, rows: list[dict]) -> list[dict]:
    """Assign each row a unique (topic, partition, offset), leaving occasional offset gaps."""
    last_offsets = dict.fromkeys([("orders", 0), ("orders", 1), ("replayed", 0)], 100)
    assigned_rows = []
    for row in sorted(rows, key=lambda row: row["kafka_ts"]):
        topic_partition = rng.choice(list(last_offsets))
        last_offsets[topic_partition] += rng.choice([1] * 12 + [2, 3, 1000])
        assigned_rows.append(
            row
            | {
                "topic": topic_partition[0],
                "kafka_partition": topic_partition[1],
                "kafka_offset": last_offsets[topic_partition],
            }
        )
    return assigned_rows
