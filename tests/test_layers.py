"""Tests for the Silver, Gold and mart layers using handcrafted rows."""

from datetime import timedelta

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    at,
    make_bronze_df,
    make_silver_row,
    make_bronze_row,
    make_silver_df,
)
from tests.support import assert_same_rows, changed_settings, tuples
from tiffin.jobs import exchange, gold, marts, recovery
from tiffin.jobs.refresh import refresh, refresh_changes
from tiffin.jobs.upkeep import compact_small_files
from tiffin.plans.gold import (
    eta_features,
    build_eta_features_for_events,
    hourly_metrics,
)
from tiffin.plans.marts import aggregate_daily_performance, build_feature_facts
from tiffin.plans.silver import to_quarantine, to_silver
from tiffin.quality.gate import QualityError
from tiffin.schemas import EVENT_FIELDS, SILVER_FIELDS
from tiffin.sources.extracts import SILVER, read
from tiffin.sources.lake import Lake
from tiffin.sources.table import Table


def test_reject_reason_lists_all_failed_rules(spark):
    bronze_df = make_bronze_df(
        spark,
        make_bronze_row("free", order_value_usd=0.0, customer_id=""),
        make_bronze_row("no amount", order_value_usd=None),
        make_bronze_row("two faults", customer_id=None, order_value_usd=-5.0),
        make_bronze_row("no time", event_ts="soon"),
        make_bronze_row() | dict.fromkeys(EVENT_FIELDS) | {"raw_value": "not json"},
    )
    assert to_silver(bronze_df).columns == list(SILVER_FIELDS)
    assert tuples(to_silver(bronze_df), "order_id") == [("free",)]
    assert tuples(to_quarantine(bronze_df), "order_id", "_reject_reason") == [
        (
            None,
            "null_order_id,null_customer_id,bad_event_ts,missing_order_value,malformed_json",
        ),
        ("no amount", "missing_order_value"),
        ("no time", "bad_event_ts"),
        ("two faults", "null_customer_id,negative_order_value"),
    ]


_row = st.tuples(
    st.sampled_from(["o1", "o2", None]),
    st.sampled_from(["CREATED", None]),
    st.integers(0, 2),
    st.sampled_from([1.0, 1.0, -1.0, None]),
)


def test_on_time_rate_uses_previous_49_deliveries(spark):
    deliveries = [
        make_silver_row(f"o{n:02d}", "DELIVERED", at(n), eta_minutes=45 + (n > 0))
        for n in range(51)
    ]
    silver_df = make_silver_df(
        spark,
        *deliveries,
        make_silver_row("o01", "CREATED", at(-5)),
        make_silver_row("never", "CREATED"),
    )
    rows = tuples(
        eta_features(silver_df), "order_id", "status", "restaurant_on_time_rate_rolling"
    )
    rates = {(order_id, status): rate for order_id, status, rate in rows}
    assert rates["o00", "DELIVERED"] == rates["never", "CREATED"] == 0.8
    assert rates["o01", "DELIVERED"] == rates["o01", "CREATED"] == 1.0
    assert rates["o49", "DELIVERED"] == 1 / 49
    assert rates["o50", "DELIVERED"] == 0.0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "chosen", ["event_ts > '2026-03-20'", "status = 'REFUNDED'", "false"]
)
def test_features_for_event_subset_match_full_computation(spark, awkward_data, chosen):
    silver_df = read(spark, awkward_data, SILVER)
    assert_same_rows(
        build_eta_features_for_events(silver_df.filter(chosen), silver_df),
        eta_features(silver_df).filter(chosen),
    )


def test_load_features_are_zero_for_null_ids(spark):
    silver_df = make_silver_df(
        spark,
        make_silver_row("a", "ACCEPTED"),
        make_silver_row("b", "ACCEPTED", driver_id=None, restaurant_id=None),
        make_silver_row("c", "CREATED"),
    )
    actual = tuples(
        eta_features(silver_df),
        "order_id",
        "driver_active_orders",
        "restaurant_open_orders",
    )
    assert actual == [("a", 1, 2), ("b", 0, 0), ("c", 0, 2)]


def test_boundary_event_joins_both_hourly_windows_unless_half_open(spark):
    silver_df = make_silver_df(
        spark,
        make_silver_row("before", "CANCELED", at(-1)),
        make_silver_row("on the hour", when=at(0)),
        make_silver_row("after", when=at(0.001)),
        make_silver_row("nowhere", restaurant_id=None),
    )
    features_df = eta_features(silver_df)
    metrics_df = hourly_metrics(silver_df)
    expected_half_open = [
        ("after", 0.0),
        ("before", 1.0),
        ("nowhere", None),
        ("on the hour", 0.0),
    ]
    columns = "order_id", "restaurant_recent_cancel_rate"
    assert (
        tuples(build_feature_facts(features_df, metrics_df, half_open=True), *columns)
        == expected_half_open
    )
    assert tuples(build_feature_facts(features_df, metrics_df), *columns) == [
        *expected_half_open,
        ("on the hour", 1.0),
    ]


def test_daily_averages_weight_hours_equally(spark):
    peak_hour_rows = [
        make_silver_row(f"o{n}", order_value_usd=10.0, eta_minutes=None)
        for n in range(3)
    ]
    silver_df = make_silver_df(
        spark,
        *peak_hour_rows,
        make_silver_row("late", "CANCELED", at(hours=5), order_value_usd=20.01),
    )
    assert tuples(aggregate_daily_performance(hourly_metrics(silver_df))) == [
        ("r1", at(hours=-12), 4, 1, 0.25, 15.01, 30.0)
    ]


def test_feature_mart_includes_late_events_only_with_lookback(spark, lake):
    initial_rows = [
        make_silver_row("early", when=at(0)),
        make_silver_row("newest", when=at(60)),
    ]
    gold.build_gold(lake, make_silver_df(spark, *initial_rows))
    marts.update_feature_mart(lake)
    gold.build_gold(
        lake,
        make_silver_df(
            spark,
            *initial_rows,
            make_silver_row("late", when=at(30)),
            make_silver_row("early", "ACCEPTED", at(61)),
        ),
    )
    for _ in range(2):
        marts.update_feature_mart(lake)
        assert tuples(lake.feature_mart.read(), "order_id", "event_ts") == [
            ("early", at(61)),
            ("newest", at(60)),
        ]
    assert tuples(marts.feature_mart_drift(lake), "order_id", "finding") == [
        ("late", "missing"),
        ("newest", "stale_values"),
    ]
    marts.update_feature_mart(lake, look_back=timedelta(hours=1))
    assert marts.feature_mart_drift(lake).isEmpty()


def test_full_refresh_removes_feature_mart_drift(spark, lake):
    gold.build_gold(
        lake, make_silver_df(spark, make_silver_row("withdrawn", when=at(60)))
    )
    marts.update_feature_mart(lake)
    gold.build_gold(
        lake,
        make_silver_df(
            spark, make_silver_row("late"), make_silver_row("late", "ACCEPTED", at(5))
        ),
    )
    marts.full_refresh_feature_mart(lake)
    assert tuples(lake.feature_mart.read(), "order_id", "event_ts") == [("late", at(5))]


@pytest.mark.parametrize("database", ["", "served"])
def test_gold_and_marts_are_queryable_by_name_after_each_refresh(spark, lake, database):
    reader_session = spark.newSession() if database else spark
    with changed_settings(spark, {exchange.DATABASE_CONF_KEY: database}):
        for day in range(2):
            lake.silver.upsert(
                make_silver_df(spark, make_silver_row(f"o{day}", when=at(days=day)))
            )
            (refresh_changes if day else refresh)(lake, at(days=day))
            for name, expected_df in exchange.get_views(lake).items():
                if not name.endswith("_orders"):
                    assert_same_rows(
                        reader_session.table(f"{database}.{name}".lstrip(".")),
                        expected_df,
                    )
        assert (
            reader_session.table(
                f"{database}.stg_restaurant_ops_metrics".lstrip(".")
            ).count()
            == 2
        )


@pytest.mark.parametrize("database", ["", "staged"])
def test_staging_views_exclude_null_order_ids_and_hours_without_orders(
    spark, lake, database
):
    with changed_settings(spark, {exchange.DATABASE_CONF_KEY: database}):
        gold.build_gold(
            lake,
            make_silver_df(
                spark, make_silver_row("o1"), make_silver_row(None, when=at(hours=1))
            ),
        )
    features_df, metrics_df = (
        spark.table(f"{database}.{name}".lstrip(".")) for name in exchange.STAGING_VIEWS
    )
    assert lake.eta_features.read().count() == lake.hourly_metrics.read().count() == 2
    assert tuples(features_df) == [("o1", "r1", None, 30, 0, 2, 0.8, at())]
    assert tuples(metrics_df) == [("r1", at(), at(60), 1, 20.0, 0, 0.0, 30.0)]


def test_quality_gate_failure_reports_checks_and_leaves_gold_unchanged(spark, lake):
    lake.silver.overwrite(
        make_silver_df(spark, make_silver_row("o1"), make_silver_row("o1", "ACCEPTED"))
    )
    refresh(lake, at=at(60))
    commits_before = {
        name: table.last_commit()
        for name, table in lake.named_tables().items()
        if isinstance(table, Table)
    }
    lake.silver.upsert(
        make_silver_df(spark, make_silver_row("o2", order_value_usd=10000.01))
    )
    with pytest.raises(
        QualityError,
        match="quality_gate failed: between:order_value_usd, freshness:event_ts",
    ):
        refresh(lake, at=at(61))
    assert [
        name
        for name, commit in commits_before.items()
        if lake.named_tables()[name].last_commit() != commit
    ] == ["silver_orders"]


def test_incremental_refresh_matches_full_refresh_for_metrics_and_marts(spark, lake):
    reference_lake = Lake.scratch(spark)
    initial_rows = [
        make_silver_row("old", "DELIVERED", at(days=-2), eta_minutes=50),
        make_silver_row("moved", when=at(days=-1)),
        make_silver_row("open"),
    ]
    changed_rows = [
        make_silver_row("moved", when=at(-30)),
        make_silver_row("open", "DELIVERED", at(20)),
        make_silver_row("new", when=at(70)),
    ]
    for target_lake, refresh_fn in ((lake, refresh_changes), (reference_lake, refresh)):
        target_lake.silver.upsert(make_silver_df(spark, *initial_rows))
        refresh(target_lake, at())
        target_lake.silver.upsert(make_silver_df(spark, *changed_rows))
        refresh_fn(target_lake, at(70), look_back=timedelta(hours=1))
    for name in ("hourly_metrics", "feature_mart", "daily_mart"):
        assert_same_rows(
            getattr(lake, name).read(), getattr(reference_lake, name).read()
        )
    assert lake.eta_features.last_commit().number == 1

    commits_before = lake.hourly_metrics.last_commit(), lake.feature_mart.last_commit()
    lake.silver.upsert(
        make_silver_df(
            spark, make_silver_row("dear", when=at(75), order_value_usd=10001.0)
        )
    )
    with pytest.raises(
        QualityError, match="quality_gate failed: between:order_value_usd"
    ):
        refresh_changes(lake, at(75))
    assert (
        lake.hourly_metrics.last_commit(),
        lake.feature_mart.last_commit(),
    ) == commits_before


def test_refresh_writes_marts_before_raising_on_failed_mart_tests(spark, lake):
    with pytest.raises(
        QualityError, match=r"mart_tests failed: fct_eta_features.not_null:eta_minutes$"
    ):
        refresh(lake, at(), make_silver_df(spark, make_silver_row(eta_minutes=None)))
    assert lake.daily_mart.read().count() == 1


def test_refresh_can_be_retried_after_interrupted_commit(spark, lake, monkeypatch):
    silver_df = make_silver_df(
        spark,
        make_silver_row("o1"),
        make_silver_row("o1", "DELIVERED", at(30)),
        make_silver_row("o2", when=at(10)),
    )
    reference_lake = Lake.scratch(spark)
    refresh(reference_lake, at(30), silver_df)

    original_commit = Table._commit
    for name in (
        "eta_model_features",
        "fct_eta_features",
        "dim_restaurant_daily_performance",
    ):

        def failing_commit(table, *args, **kwargs):
            if table.path.endswith(name):
                raise InterruptedError
            original_commit(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "_commit", failing_commit)
            refresh(lake, at(30), silver_df)
    refresh(lake, at(30), silver_df)
    for name in ("hourly_metrics", "eta_features", "feature_mart", "daily_mart"):
        assert_same_rows(
            getattr(lake, name).read(), getattr(reference_lake, name).read()
        )


def test_rebuild_reparses_raw_payload_and_is_idempotent(spark, lake):
    bronze_df = make_bronze_df(
        spark,
        make_bronze_row("o1") | {"order_id": "misread"},
        make_bronze_row("o2", raw_value="{}"),
    )
    for _ in range(2):
        recovery.rebuild(lake, bronze_df, at())
        assert (
            tuples(lake.silver.read(), "order_id")
            == tuples(lake.eta_features.read(), "order_id")
            == [("o1",)]
        )
        assert lake.quarantine.read().count() == 1


def test_build_gold_adds_new_column_and_overwrites_previous_rows(spark, lake):
    gold.build_gold(lake, make_silver_df(spark, make_silver_row(when=at(days=1))))
    gold.build_gold(
        lake,
        make_silver_df(spark, make_silver_row()),
        {"top_value": F.max("order_value_usd")},
    )
    assert tuples(lake.hourly_metrics.read(), "window_start", "top_value") == [
        (at(), 20.0)
    ]
