"""Tests for the models: holdout accuracy, absence of data leakage, and agreement with NumPy reference fits."""

import json
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import at, make_silver_row, make_df, make_silver_df
from tests.support import assert_same_rows, run_sql, tuples
from tiffin.jobs.sql import ETA_FEATURES
from tiffin.models import (
    cancellation,
    delivery_time,
    demand,
    linear,
    queries,
    search,
    zones,
)
from tiffin.models.event_model import EventModel, get_latest_model_path
from tiffin.models.examples import get_created_orders
from tiffin.models.queries import TRAINING_CUTOFF
from tiffin.plans.gold import MODEL_FEATURES
from tiffin.plans.sql import DELIVERIES_CTE
from tiffin.sources.extracts import SILVER, read
from tiffin.streaming.queries import stream_eta_scoring


def load_training_minutes(data_dir):
    query = f"WITH {DELIVERIES_CTE} SELECT minutes FROM deliveries WHERE delivered_ts < '{TRAINING_CUTOFF}'"
    return run_sql(query, data_dir)["minutes"].to_numpy()


def load_saved_metrics(spark, model_root):
    return json.loads(
        Path(get_latest_model_path(spark, model_root), "figures.json").read_text()
    )


def test_delivery_time_model_beats_median_baseline_on_holdout(spark, medium_data, lake):
    model_root = lake.model_root("checkout")
    scored = delivery_time.train_and_score(
        read(spark, medium_data, SILVER), TRAINING_CUTOFF, model_root
    ).toPandas()
    assert scored["predicted_minutes"].between(0, np.inf, inclusive="neither").all()
    labeled = scored.dropna()
    mae = (labeled["predicted_minutes"] - labeled["actual_minutes"]).abs().mean()
    assert len(labeled) >= 3000
    assert (
        mae
        <= 0.75
        * (labeled["actual_minutes"] - np.median(load_training_minutes(medium_data)))
        .abs()
        .mean()
    )
    assert load_saved_metrics(spark, model_root)["mae_minutes"] == pytest.approx(mae)


def test_prediction_intervals_cover_80_percent_of_holdout(spark, medium_data):
    intervals = queries.eta_prediction_intervals(spark, medium_data).toPandas()
    assert intervals["low_minutes"].between(0, intervals["high_minutes"]).all()
    labeled = intervals.dropna()
    assert (
        0.75
        <= labeled["actual_minutes"]
        .between(labeled["low_minutes"], labeled["high_minutes"])
        .mean()
        <= 0.85
    )
    p10, p90 = np.percentile(load_training_minutes(medium_data), [10, 90])
    assert (labeled["high_minutes"] - labeled["low_minutes"]).mean() <= 0.85 * (
        p90 - p10
    )


def test_remaining_time_model_beats_per_status_median_baseline(spark, medium_data):
    medians = run_sql(
        f"""SELECT s.status, median((epoch_us(d.event_ts) - epoch_us(s.event_ts)) / 6e7) AS minutes
            FROM silver_orders s JOIN silver_orders d USING (order_id)
            WHERE d.status = 'DELIVERED' AND d.event_ts > s.event_ts AND d.event_ts < '{TRAINING_CUTOFF}' GROUP BY 1""",
        medium_data,
    ).to_pandas()
    scored = stream_eta_scoring(spark, medium_data).toPandas()
    assert scored["predicted_remaining"].between(0, np.inf, inclusive="left").all()
    assert not scored.duplicated(["order_id", "status"]).any()
    labeled = scored.dropna().merge(medians, on="status")
    mae = (
        labeled[["predicted_remaining", "minutes"]]
        .sub(labeled["actual_remaining"], axis=0)
        .abs()
        .mean()
    )
    assert len(labeled) >= 10000
    assert mae["predicted_remaining"] <= 0.75 * mae["minutes"]


def test_cancel_risk_auc_and_calibration_on_holdout(spark, medium_data, lake):
    model_root = lake.model_root("risk")
    scored = cancellation.train_and_score(
        read(spark, medium_data, SILVER), TRAINING_CUTOFF, model_root
    ).toPandas()
    risk = scored["cancel_risk"]
    canceled = scored["canceled"]
    auc = (risk.rank()[canceled].mean() - (canceled.sum() + 1) / 2) / (~canceled).sum()
    assert risk.between(0, 1).all()
    assert auc >= 0.62
    assert 0.7 <= risk.mean() / canceled.mean() <= 1.3
    assert load_saved_metrics(spark, model_root)["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )


def test_demand_forecast_beats_flat_baseline(spark, medium_data):
    baseline = run_sql(
        f"""SELECT restaurant_id, count(*) FILTER (event_ts + INTERVAL 336 HOUR >= '{TRAINING_CUTOFF}') / 336 AS flat
            FROM silver_orders WHERE status = 'CREATED' AND restaurant_id IS NOT NULL AND event_ts < '{TRAINING_CUTOFF}'
            GROUP BY 1""",
        medium_data,
    ).to_pandas()
    hourly = (
        queries.restaurant_demand_forecast(spark, medium_data)
        .toPandas()
        .merge(baseline, on="restaurant_id")
    )
    assert len(hourly) == 168 * len(baseline)
    sse = {
        name: ((hourly[name] - hourly["actual_orders"]) ** 2).sum()
        for name in ("forecast_orders", "flat")
    }
    assert sse["forecast_orders"] <= 0.85 * sse["flat"]
    assert hourly["forecast_orders"].sum() == pytest.approx(
        hourly["actual_orders"].sum(), rel=0.2
    )


def test_forecast_covers_known_restaurants_without_leakage_from_forecast_week(spark):
    history = [
        make_silver_row("o1", when=at(days=-1)),
        make_silver_row("old", when=at(days=-40), restaurant_id="quiet"),
    ]
    holdout = [
        make_silver_row("o2", when=at(0)),
        make_silver_row("o3", when=at(59)),
        make_silver_row("o4", when=at(1), restaurant_id="new"),
    ]
    forecast_df = demand.forecast_week_ahead(
        make_silver_df(
            spark, *history, *holdout, make_silver_row("beyond", when=at(days=7))
        ),
        at(),
    )
    assert tuples(forecast_df.where("actual_orders > 0").drop("forecast_orders")) == [
        ("r1", at(), 2)
    ]
    assert_same_rows(
        forecast_df,
        demand.forecast_week_ahead(make_silver_df(spark, *history), at()),
        ignore=["actual_orders"],
    )
    assert tuples(forecast_df.groupBy("restaurant_id").count()) == [
        ("quiet", 168),
        ("r1", 168),
    ]


@pytest.mark.parametrize(
    ("days_ago", "weekly"),
    [
        (range(1, 8), 70),
        (range(1, 4), 70),
        (range(1, 25), 70),
        (range(15, 22), 70 * 0.25 / (1 + 0.5 + 0.25)),
    ],
    ids=[
        "one week",
        "three days",
        "over three weeks",
        "only the week before the last two",
    ],
)
def test_forecast_normalizes_order_counts_by_observed_period(spark, days_ago, weekly):
    orders = [
        make_silver_row(f"o{day}-{n}", when=at(hours=n, days=-day))
        for day in days_ago
        for n in range(10)
    ]
    forecast_df = demand.forecast_week_ahead(
        make_silver_df(spark, *orders), at(), half_life_weeks=1
    )
    assert forecast_df.agg(F.sum("forecast_orders")).first()[0] == pytest.approx(
        weekly, rel=0.01
    )


def test_training_does_not_clip_long_delivery_times_or_etas(spark, lake):
    def make_order_events(order_id, created_minute, eta):
        return make_silver_row(
            order_id, when=at(created_minute), eta_minutes=eta
        ), make_silver_row(order_id, "DELIVERED", at(created_minute + eta))

    history = [
        row
        for n in range(40)
        for row in make_order_events(f"o{n}", -1440, (100, 200)[n % 2])
    ]
    silver_df = make_silver_df(
        spark,
        *history,
        *make_order_events("long", 0, 100),
        *make_order_events("longer", 0, 200),
    )
    scored_df = delivery_time.train_and_score(silver_df, at(), lake.model_root("model"))
    assert dict(tuples(scored_df, "order_id", "predicted_minutes")) == pytest.approx(
        {"long": 100, "longer": 200}, rel=0.3
    )


@pytest.mark.parametrize(
    ("train", "outcome"),
    [
        (delivery_time.train_and_score, "actual_minutes"),
        (cancellation.train_and_score, "canceled"),
    ],
    ids=["delivery_time", "cancel_risk"],
)
def test_predictions_ignore_future_rows_and_handle_edge_cases(
    spark, awkward_data, lake, train, outcome
):
    as_of_ts = at(days=14, hours=12)
    null_fields = dict.fromkeys(["restaurant_id", "eta_minutes", "lat", "lng"])
    edge_cases = [
        make_silver_row("bare", when=as_of_ts, **null_fields),
        make_silver_row(
            "unseen", when=as_of_ts, restaurant_id="new", eta_minutes=2**31 - 1
        ),
        make_silver_row("unseen", "DELIVERED", at(days=15)),
        make_silver_row("bare", "CANCELED", at(days=15)),
    ]
    silver_df = read(spark, awkward_data, SILVER).unionByName(
        make_silver_df(spark, *edge_cases)
    )
    model_root = lake.model_root("model")

    def train_and_score(df):
        return train(df, TRAINING_CUTOFF, model_root).toPandas().set_index("order_id")

    as_of_scores = train_and_score(silver_df.where(col("event_ts") <= as_of_ts))
    full_scores = train_and_score(silver_df).loc[as_of_scores.index]
    prediction_col = as_of_scores.columns[-1]
    assert {"bare", "unseen"} < set(as_of_scores.index) and not as_of_scores[
        outcome
    ].equals(full_scores[outcome])
    assert np.isfinite(as_of_scores[prediction_col]).all()
    assert as_of_scores[prediction_col].to_numpy() == pytest.approx(
        full_scores[prediction_col].to_numpy(), rel=1e-4
    )
    assert len(list(Path(model_root).glob("*/settings.json"))) == 2


def test_training_without_examples_raises(spark, lake):
    with pytest.raises(ValueError, match="no examples"):
        delivery_time.train_and_score(
            make_silver_df(spark, make_silver_row()), at(), lake.model_root("model")
        )


def test_model_search_saves_best_candidate_with_holdout_error(spark, small_data, lake):
    silver_df = read(spark, small_data, SILVER)
    model_root = lake.model_root(delivery_time.DELIVERY_TIME_MODEL)
    trials = search.run_model_search(
        lake, silver_df, [at(days=6.5), at(days=10), TRAINING_CUTOFF]
    ).toPandas()
    assert (
        len(trials)
        == 2 * len(search.CANDIDATES) + 1
        == lake.table(search.TRIAL_LOG).read().count()
    )
    best_trials = trials[trials["is_best"]].set_index("fold_no").sort_index()
    assert set(best_trials["overall_mae_minutes"]) == {
        trials["overall_mae_minutes"].min()
    }
    assert list(best_trials["held_out"]) == [False, False, True]
    validation_mae = np.average(
        best_trials.loc[:2, "mae_minutes"], weights=best_trials.loc[:2, "test_rows"]
    )
    assert best_trials.loc[3, "overall_mae_minutes"] == pytest.approx(validation_mae)

    model = EventModel.load(spark, get_latest_model_path(spark, model_root))
    scored_df = model.predict(
        get_created_orders(silver_df).where(col("event_ts") >= TRAINING_CUTOFF)
    )
    for metrics in (
        delivery_time.compute_error_metrics(scored_df),
        load_saved_metrics(spark, model_root),
    ):
        assert metrics["mae_minutes"] == pytest.approx(
            best_trials.loc[3, "mae_minutes"]
        )


def test_least_squares_matches_numpy(spark, awkward_data):
    features = (
        run_sql(ETA_FEATURES, awkward_data).to_pandas().dropna(subset="eta_minutes")
    )
    design = np.column_stack([np.ones(len(features)), features[list(MODEL_FEATURES)]])
    coefficients, (sse,), *_ = np.linalg.lstsq(design, features["eta_minutes"])
    actual = {
        term: values
        for term, *values in tuples(queries.eta_linear_model(spark, awkward_data))
    }
    for term, coefficient in zip(["intercept", *MODEL_FEATURES], coefficients):
        assert actual[term] == pytest.approx(
            [coefficient, len(features), np.sqrt(sse / len(features))], rel=1e-8
        )


@pytest.mark.parametrize(
    "points",
    [
        [],
        [(1, 2, 3), (2, 1, 5)],
        [(n, 7, n * n) for n in range(5)],
        [(n, 2 * n + 1, n * n) for n in range(5)],
    ],
    ids=["no rows", "too few", "constant", "collinear"],
)
def test_rank_deficient_fit_returns_null_coefficients(spark, points):
    fields = dict.fromkeys("aby", "int")
    fit_df = linear.fit_least_squares(
        make_df(spark, [dict(zip(fields, point)) for point in points], fields),
        "y",
        ["a", "b"],
    )
    assert tuples(fit_df) == [
        (term, None, len(points), None) for term in ("a", "b", "intercept")
    ]


def test_delay_effects_match_dense_ridge_solution(spark, awkward_data):
    deliveries = run_sql(
        f"WITH {DELIVERIES_CTE} SELECT restaurant_id, driver_id, minutes FROM deliveries",
        awkward_data,
    )
    deliveries = deliveries.drop_null().to_pandas()
    entities = [
        (kind, entity_id)
        for kind in ("restaurant", "driver")
        for entity_id in deliveries[f"{kind}_id"].unique()
    ]
    design = np.column_stack(
        [deliveries[f"{kind}_id"] == entity_id for kind, entity_id in entities]
    ).astype(float)
    minutes = deliveries["minutes"].to_numpy()
    effects = np.linalg.solve(
        design.T @ design + 50 * np.eye(len(entities)),
        design.T @ (minutes - minutes.mean()),
    )

    actual = {
        (kind, entity_id): values
        for kind, entity_id, *values in tuples(
            queries.delay_attribution(spark, awkward_data)
        )
    }
    assert actual.keys() == set(entities)
    for entity, indicator, effect in zip(entities, design.T, effects):
        expected = [
            indicator.sum(),
            indicator @ minutes / indicator.sum(),
            minutes.mean() + effect,
        ]
        assert actual[entity] == pytest.approx(expected, abs=1e-6)


def assert_valid_zones(zoned_df):
    rows_by_restaurant = defaultdict(list)
    for restaurant_id, *row in tuples(
        zoned_df, "restaurant_id", "lat", "lng", "zone_no", "zone_lat", "zone_lng"
    ):
        rows_by_restaurant[restaurant_id].append(row)
    for rows in map(np.array, rows_by_restaurant.values()):
        points = rows[:, :2]
        labels = rows[:, 2].astype(int) - 1
        assigned_centroids = rows[:, 3:]
        centroids = np.unique(assigned_centroids, axis=0)
        assert len(centroids) == min(3, len(np.unique(points, axis=0)))
        assert (centroids[labels] == assigned_centroids).all()
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert (
            distances[np.arange(len(rows)), labels] <= distances.min(axis=1) + 1e-12
        ).all()
        for label, centroid in enumerate(centroids):
            assert (
                np.linalg.norm(points[labels == label].mean(axis=0) - centroid)
                <= 0.0005
            )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_zone_clustering_converges(spark, request, data):
    assert_valid_zones(queries.delivery_zones(spark, request.getfixturevalue(data)))


@pytest.mark.parametrize("grid_side", [4, zones.GRID_SIDE])
def test_zones_are_valid_when_outlier_collapses_other_points_into_one_grid_cell(
    spark, monkeypatch, grid_side
):
    monkeypatch.setattr(zones, "GRID_SIDE", grid_side)
    nearby_orders = [
        make_silver_row(f"o{n}", lat=10 + n % 7 * 0.002, lng=20 + n % 2 * 0.03)
        for n in range(40)
    ]
    edge_cases = [
        make_silver_row("far", lat=-80.0, lng=-170.0),
        make_silver_row("lost", lat=0.0, lng=0.0),
        make_silver_row("one", restaurant_id="single"),
    ]
    zoned_df = zones.zoned_orders(make_silver_df(spark, *nearby_orders, *edge_cases))
    assert zoned_df.count() == len(nearby_orders) + 2
    assert_valid_zones(zoned_df)
