"""Tests for reports, features and audits on small synthetic datasets with manually computed expected results."""

import math
from datetime import date

import pytest

from tests.builders import at, make_silver_row, make_bronze_row, write_extracts
from tests.support import sort_tuples, tuples
from tiffin.analytics import queries as analytics
from tiffin.features import queries as features
from tiffin.jobs import queries as jobs
from tiffin.models import queries as models
from tiffin.quality import queries as quality

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
KM_PER_DEGREE = 6371 * math.pi / 180

# Order a is delivered after 50 minutes, b is canceled after acceptance, and c is never accepted.
LUNCH = [
    make_silver_row("a", "CREATED", at(0), eta_minutes=40),
    make_silver_row("a", "ACCEPTED", at(5), eta_minutes=44),
    make_silver_row("a", "PICKED_UP", at(20), eta_minutes=None),
    make_silver_row(
        "a", "DELIVERED", at(50), eta_minutes=50, order_value_usd=26.0, lat=10.03
    ),
    make_silver_row("b", "CREATED", at(10), customer_id="c2", order_value_usd=50.0),
    make_silver_row("b", "ACCEPTED", at(30), customer_id="c2", eta_minutes=36),
    make_silver_row("b", "CANCELED", at(70), customer_id="c2"),
    make_silver_row("c", "CREATED", at(60), eta_minutes=20),
]


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query, expected, columns="", **extracts):
        result_df = query(
            spark, write_extracts(tmp_path, **(extracts or {"silver": LUNCH}))
        )
        approx_rows = [
            tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
            for row in sort_tuples(expected)
        ]
        assert tuples(result_df, *columns.split()) == approx_rows

    return assert_query_result


def test_order_lifecycle_snapshot(expect):
    expected = [
        (
            "a",
            "r1",
            "d1",
            "DELIVERED",
            26.0,
            at(0),
            at(5),
            at(20),
            at(50),
            None,
            5.0,
            15.0,
            30.0,
        ),
        (
            "b",
            "r1",
            "d1",
            "CANCELED",
            20.0,
            at(10),
            at(30),
            None,
            None,
            at(70),
            20.0,
            None,
            None,
        ),
        (
            "c",
            "r1",
            None,
            "CREATED",
            20.0,
            at(60),
            None,
            None,
            None,
            None,
            None,
            None,
            None,
        ),
    ]
    expect(analytics.order_lifecycle_snapshot, expected)


def test_order_status_history(expect):
    silver = [
        make_silver_row("a", "ACCEPTED"),
        make_silver_row("a", "CREATED"),
        make_silver_row("a", "CANCELED", at(9)),
        make_silver_row("a", "REFUNDED"),
    ]
    expected = [
        (1, "CREATED", at(0), at(0), "ACCEPTED", False),
        (2, "ACCEPTED", at(0), at(9), "CANCELED", False),
        (3, "CANCELED", at(9), None, None, True),
    ]
    columns = "version_no status valid_from valid_to next_status is_current"
    expect(analytics.order_status_history, expected, columns, silver=silver)


def test_order_funnel_daily(expect):
    expect(analytics.order_funnel_daily, [("r1", MONDAY, 3, 2, 1, 1, 0, 1, 1, 1 / 3)])


def test_order_performance_totals(expect):
    grains = [("restaurant_day", "r1", MONDAY), ("restaurant", "r1", None)]
    grains += [("day", None, MONDAY), ("total", None, None)]
    expect(
        analytics.order_performance_totals,
        [(*grain, 3, 1, 1 / 3, 2, 30.0, 30.0) for grain in grains],
    )


def test_eta_accuracy_by_restaurant(expect):
    silver = [*LUNCH, make_silver_row("c", "DELIVERED", at(76))]
    expect(
        analytics.eta_accuracy_by_restaurant,
        [("r1", 2, 3.0, 7.0, 33.0, 1.0, 0.5, 0.5)],
        silver=silver,
    )


def test_eta_revision_accuracy(expect):
    expected = [
        ("r1", "CREATED", 1, 0.0, 10.0, 10.0),
        ("r1", "ACCEPTED", 1, 4.0, 6.0, 6.0),
    ]
    expect(analytics.eta_revision_accuracy, expected)


def test_restaurant_rolling_metrics(expect):
    first = ("r1", at(hours=1), 6, 0, 0.0, 26.0, 1)
    last = ("r1", at(hours=25), 2, 1, 0.5, 20.0, 1)
    overlapping = [("r1", at(hours=end), 8, 1, 0.125, 24.5, 2) for end in range(2, 25)]
    expect(analytics.restaurant_rolling_metrics, [first, *overlapping, last])


def test_restaurant_daily_leaders(expect):
    silver = [
        make_silver_row("a", "CANCELED"),
        make_silver_row("b", restaurant_id="r2"),
        make_silver_row("c", when=at(days=1)),
    ]
    expected = [
        (MONDAY, 1, "r2", 1, 0, 0.5, None),
        (MONDAY, 2, "r1", 1, 1, 0.5, None),
        (TUESDAY, 1, "r1", 1, 0, 1.0, 2),
    ]
    expect(
        analytics.restaurant_daily_leaders,
        expected,
        silver=[*silver, make_silver_row("d", restaurant_id=None)],
    )


def test_driver_daily_utilization(expect):
    overnight = [
        make_silver_row("n", "ACCEPTED", at(-10, hours=12)),
        make_silver_row("n", "DELIVERED", at(15, hours=12)),
    ]
    expected = [("d1", MONDAY, 3, 75.0, 20.0, 2), ("d1", TUESDAY, 1, 15.0, 0.0, 1)]
    expect(analytics.driver_daily_utilization, expected, silver=LUNCH + overnight)


def test_dispatch_markets(expect):
    silver = [
        *LUNCH,
        make_silver_row("d", "ACCEPTED", restaurant_id="r2"),
        make_silver_row("e", restaurant_id="d1"),
    ]
    connected = [
        (*member, "driver:d1", 2, 1)
        for member in (("driver", "d1"), ("restaurant", "r1"), ("restaurant", "r2"))
    ]
    expect(
        analytics.dispatch_markets,
        [*connected, ("restaurant", "d1", "restaurant:d1", 1, 0)],
        silver=silver,
    )


def test_customer_weekly_retention(expect):
    silver = [
        *LUNCH,
        make_silver_row("d", customer_id="c3"),
        make_silver_row("e", when=at(days=14), customer_id="c3"),
    ]
    expected = [
        (MONDAY, False, 0, 2, 2, 3, 1.0),
        (MONDAY, False, 2, 2, 1, 1, 0.5),
        (MONDAY, True, 0, 1, 1, 1, 1.0),
    ]
    expect(analytics.customer_weekly_retention, expected, silver=silver)


def test_delivery_time_by_distance(expect):
    expect(
        analytics.delivery_time_by_distance,
        [(3, 12, 1, 30.0, 30.0, 2 * 0.03 * KM_PER_DEGREE)],
    )


def test_demand_hotspots(expect):
    positions = (
        [(1.005, 2.005)] * 3
        + [(1.015, 2.015)] * 4
        + [(1.025, 2.025)] * 2
        + [(1.035, 2.035)] * 3
    )
    silver = [
        make_silver_row(f"o{n}", lat=lat, lng=lng)
        for n, (lat, lng) in enumerate(positions)
    ]
    expected = [
        (100, 200, 3, 100, 200, 2, 7),
        (101, 201, 4, 100, 200, 2, 7),
        (103, 203, 3, 103, 203, 1, 3),
    ]
    expect(analytics.demand_hotspots, expected, silver=silver)


def test_load_features_point_in_time(expect):
    loads = {
        0: (0, 0),
        5: (0, 1),
        10: (0, 1),
        20: (1, 2),
        30: (1, 1),
        50: (2, 1),
        60: (0, 1),
        70: (1, 2),
    }
    expected = [(at(minute), *load) for minute, load in loads.items()]
    expect(
        features.load_features_point_in_time,
        expected,
        "event_ts driver_active_orders restaurant_open_orders",
    )


def test_on_time_rate_point_in_time(expect):
    before = [(at(minute), 0, None, 0.8) for minute in (0, 5, 10, 20, 30, 50)]
    after = [(at(minute), 1, at(50), 0.0) for minute in (60, 70)]
    columns = "event_ts history_rows last_delivery_ts restaurant_on_time_rate_rolling"
    expect(features.on_time_rate_point_in_time, before + after, columns)


def test_closed_hour_metrics_as_of(expect):
    before = [(at(minute), None, None, None) for minute in (0, 5, 10, 20, 30, 50)]
    after = [(at(minute), at(60), 0.0, 40.0) for minute in (60, 70)]
    columns = (
        "event_ts window_end restaurant_recent_cancel_rate restaurant_recent_avg_eta"
    )
    expect(features.closed_hour_metrics_as_of, before + after, columns)


def test_fct_eta_features_point_in_time(expect):
    silver = [
        make_silver_row("a", "ACCEPTED", eta_minutes=20),
        make_silver_row("b", "DELIVERED", at(1)),
        make_silver_row("c", "CANCELED", at(60)),
    ]
    expected = [
        ("a", "r1", "d1", 20, 0, 0, 0.8, None, None, at(0), "ACCEPTED"),
        ("b", "r1", "d1", 30, 1, 1, 0.8, None, None, at(1), "DELIVERED"),
        ("c", "r1", "d1", 30, 1, 1, 1.0, 0.0, 25.0, at(60), "CANCELED"),
    ]
    expect(features.fct_eta_features_point_in_time, expected, silver=silver)


def test_eta_feature_leakage(expect):
    # The mart reports 3 active orders for the five events with a driver, and 5 open orders for all eight events.
    expected = [
        ("driver_active_orders", 8, 5, 10 / 8, 3.0),
        ("restaurant_open_orders", 8, 8, 31 / 8, 5.0),
        ("restaurant_on_time_rate_rolling", 8, 2, 0.2, 0.8),
        ("restaurant_recent_cancel_rate", 8, 8, 0.5, 0.5),
        ("restaurant_recent_avg_eta", 8, 8, 15.0, 15.0),
    ]
    expect(features.eta_feature_leakage, expected)


def test_latest_restaurant_features(expect):
    expect(features.latest_restaurant_features, [("r1", at(70), 1, 0.0, 0.5, 25.0)])


def test_nearby_driver_supply(expect):
    driver_positions = [
        ("near", -10, 1.5),
        ("near", -1, 1.9),
        ("far", -1, 2.1),
        ("early", -10.1, 0),
        ("not before", 0, 0),
    ]
    silver = [
        make_silver_row(
            f"o{n}",
            "ACCEPTED",
            at(minute),
            driver_id=driver,
            lat=10 + km / KM_PER_DEGREE,
        )
        for n, (driver, minute, km) in enumerate(driver_positions)
    ]
    silver += [
        make_silver_row("here"),
        make_silver_row("elsewhere", lat=50.0),
        make_silver_row("lost", lat=999.0),
    ]
    expected = [
        ("here", at(), 1, 1.5),
        ("elsewhere", at(), 0, None),
        ("lost", at(), None, None),
    ]
    expect(features.nearby_driver_supply, expected, silver=silver)


def test_eta_feature_drift(expect):
    silver = [
        make_silver_row("a", eta_minutes=30),
        make_silver_row("b", when=at(days=7), eta_minutes=31),
    ]
    # Two bins swap the proportions 1.5 / 6.5 and 0.5 / 6.5.
    drifted_row = ("eta_minutes", date(2026, 3, 9), 1, 2 * math.log(3) / 6.5)
    stable_features = (
        "driver_active_orders",
        "restaurant_open_orders",
        "restaurant_on_time_rate_rolling",
    )
    expect(
        features.eta_feature_drift,
        [drifted_row, *((name, date(2026, 3, 9), 1, 0.0) for name in stable_features)],
        silver=silver,
    )


def test_eta_feature_correlations(spark, tmp_path):
    silver = [
        make_silver_row("a", when=at(1), eta_minutes=10),
        make_silver_row("b", when=at(2)),
        make_silver_row("c", when=at(61), eta_minutes=50),
    ]
    actual = tuples(
        features.eta_feature_correlations(spark, write_extracts(tmp_path, silver))
    )
    # Correlate the quoted ETAs (10, 30, 50) with their hourly means (20, 20, 50); all other features are constant.
    expected = (
        "eta_minutes",
        "restaurant_recent_avg_eta",
        3,
        pytest.approx(math.sqrt(3) / 2),
    )
    assert len(actual) == 15 and [row for row in actual if row[3] is not None] == [
        expected
    ]


def test_lifecycle_violations(expect):
    invalid_rows = [
        make_silver_row("d", when=at(9)),
        make_silver_row("d", "DELIVERED", at(8), driver_id=None),
        make_silver_row("d", "CANCELED", at(10)),
    ]
    invalid_rows += [
        make_silver_row("e", "Created"),
        make_silver_row("e", restaurant_id="r2"),
    ]
    expected = [
        ("d", rule, at(8))
        for rule in ("missing_step", "time_reversed", "two_endings", "no_driver")
    ]
    expected += [("e", "unknown_status", at()), ("e", "mixed_parties", at())]
    expect(quality.lifecycle_violations, expected, silver=LUNCH + invalid_rows)


def test_freshness_history(expect):
    silver = [
        make_silver_row("a", when=at(10)),
        make_silver_row("b", when=at(5), _ingested_at=at(90)),
    ]
    expected = [
        (at(30), 1, 1, at(10), 20.0, True),
        (at(60), 1, 0, at(10), 50.0, True),
        (at(90), 2, 1, at(10), 80.0, False),
    ]
    expect(quality.freshness_history, expected, silver=silver)


def test_gold_hour_settling(expect):
    silver = [
        make_silver_row("a"),
        make_silver_row("b", _ingested_at=at(hours=7)),
        make_silver_row("c", when=at(hours=1)),
    ]
    late_counts = {0: 1, 1: 1, 6: 0, 24: 0, 48: 0, 96: 0}
    expected = [
        (MONDAY, wait_hours, 2, late_count, 3, late_count, late_count / 3)
        for wait_hours, late_count in late_counts.items()
    ]
    expect(quality.gold_hour_settling, expected, silver=silver)


def test_hourly_volume_anomalies(expect):
    baseline_rows = [
        make_silver_row(f"o{day}-{n}", when=at(days=day))
        for day in range(7)
        for n in range(3)
    ]
    spike_rows = [make_silver_row(f"rush{n}", when=at(days=7)) for n in range(10)]
    expect(
        quality.hourly_volume_anomalies,
        [("r1", at(days=7), 10, 3.0, 3.5, True)],
        silver=baseline_rows + spike_rows,
    )


def test_driver_position_jumps(expect):
    silver = [*LUNCH, make_silver_row("d", "ACCEPTED", at(56), lat=11.03)]
    expect(
        quality.driver_position_jumps,
        [("d1", "d", "ACCEPTED", at(56), "a", KM_PER_DEGREE, 6.0)],
        silver=silver,
    )


def test_spelling_variant_audit(expect):
    expected = [("order_id", "A", 1, "a", 4), ("status", " created", 1, "CREATED", 3)]
    expect(
        quality.spelling_variant_audit,
        expected,
        silver=[*LUNCH, make_silver_row("A", " created")],
    )


def test_silver_change_feed(expect):
    bronze = [
        make_bronze_row("same"),
        make_bronze_row("moved", when=at(1), order_value_usd=21.0),
        make_bronze_row("new"),
        make_bronze_row(None),
    ]
    expected = [
        (
            "moved",
            "CREATED",
            "update",
            "order_value_usd,event_ts",
            20.0,
            21.0,
            at(0),
            at(1),
        ),
        ("new", "CREATED", "insert", None, None, 20.0, None, at(0)),
    ]
    expect(
        jobs.silver_change_feed,
        expected,
        silver=[make_silver_row("same"), make_silver_row("moved")],
        bronze=bronze,
    )


def test_eta_model_backtest(expect):
    def make_delivery_rows(order_id, day, quoted_eta, actual_minutes):
        return make_silver_row(
            order_id, when=at(days=day), eta_minutes=quoted_eta
        ), make_silver_row(order_id, "DELIVERED", at(actual_minutes, days=day))

    # Every Monday delivery takes twice its quoted ETA, so the model predicts 60 minutes for Tuesday's ETA of 30.
    training_rows = [
        row
        for n, quoted_eta in enumerate([10, 20] * 10)
        for row in make_delivery_rows(f"o{n}", 0, quoted_eta, 2 * quoted_eta)
    ]
    expected = [
        ("r1", MONDAY, 0, 20, False, 15.0, 15.0),
        ("r1", TUESDAY, 20, 1, True, 5.0, 25.0),
    ]
    expect(
        models.eta_model_backtest,
        expected,
        silver=[*training_rows, *make_delivery_rows("next", 1, 30, 55)],
    )
