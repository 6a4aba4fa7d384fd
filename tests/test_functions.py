"""Tests for the time, geospatial and rounding column expressions."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df
from tests.support import collect_dicts
from tiffin.functions.geo import EARTH_RADIUS_KM, great_circle_km, is_valid_position
from tiffin.functions.times import (
    HOUR,
    ceil_to,
    floor_to,
    parse_iso_timestamp,
    utc_date,
    utc_hour,
)
from tiffin.functions.values import round_stable


def evaluate_expressions(spark, values, data_type, *expressions):
    """Evaluate the expressions on a column ``x`` containing the values and return one tuple per value."""
    df = make_df(spark, [{"x": value} for value in values], {"x": data_type})
    return [tuple(row.values()) for row in collect_dicts(df.select(*expressions))]


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


@pytest.mark.usefixtures("far_from_utc")
def test_parse_iso_timestamp_assumes_utc_unless_offset_is_given(spark):
    expected = {
        "2026-03-08T02:30:00": utc(2026, 3, 8, 2, 30),
        "2026-01-01T10:00:00+05:30": utc(2026, 1, 1, 4, 30),
        "2026-01-01T10:00:00-0800": utc(2026, 1, 1, 18),
        "2026-01-01T10:00+01": utc(2026, 1, 1, 9),
        "2026-01-01 10:00:00.25Z": utc(2026, 1, 1, 10, 0, 0, 250000),
        "2026-01-01T10:00:00,1234567": utc(2026, 1, 1, 10, 0, 0, 123456),
        "  2026-01-01T10:00:00Z ": utc(2026, 1, 1, 10),
        "2024-02-29": utc(2024, 2, 29),
    }
    assert evaluate_expressions(
        spark, expected, "string", parse_iso_timestamp(col("x"))
    ) == [(value,) for value in expected.values()]


def test_parse_iso_timestamp_returns_null_for_invalid_input(spark):
    invalid_values = [
        None,
        "",
        "now",
        "2026",
        "10:00:00",
        "2026-02-30",
        "2026-01-01T25:00:00Z",
        "01/02/2026",
        "1774303812365",
    ]
    assert set(
        evaluate_expressions(
            spark, invalid_values, "string", parse_iso_timestamp(col("x"))
        )
    ) == {(None,)}


@pytest.mark.usefixtures("far_from_utc")
def test_time_buckets_use_utc_before_and_after_epoch(spark):
    timestamps = [utc(1969, 12, 31, 23, 30), utc(2026, 3, 8, 0)]
    expressions = floor_to("x", HOUR), ceil_to("x", HOUR), utc_date("x"), utc_hour("x")
    assert evaluate_expressions(spark, timestamps, "timestamp", *expressions) == [
        (utc(1969, 12, 31, 23), utc(1970, 1, 1), date(1969, 12, 31), 23),
        (utc(2026, 3, 8), utc(2026, 3, 8), date(2026, 3, 8), 0),
    ]


def test_round_stable_rounds_half_away_from_zero_despite_float_error(spark):
    values = [0.125, 0.125 - 1e-12, -0.125 + 1e-12, 0.125 - 1e-8, None]
    rounded = evaluate_expressions(spark, values, "double", round_stable(col("x"), 2))
    assert rounded == [(0.13,), (0.13,), (-0.13,), (0.12,), (None,)]


def test_great_circle_km_handles_antimeridian_and_antipodes(spark):
    fields = dict.fromkeys(["lat", "lng", "lat2", "lng2"], "double")
    point_pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (0.0, 0.0, 0.0, 0.0),
        (None, 1.0, 1.0, 1.0),
    ]
    df = make_df(spark, [dict(zip(fields, pair)) for pair in point_pairs], fields)
    actual = collect_dicts(
        df.select(
            great_circle_km(*fields).alias("km"), is_valid_position().alias("usable")
        )
    )
    half_circumference_km = math.pi * EARTH_RADIUS_KM
    assert [row["km"] for row in actual] == pytest.approx(
        [half_circumference_km / 180, half_circumference_km, 0, None]
    )
    assert [row["usable"] for row in actual] == [True, True, False, None]
