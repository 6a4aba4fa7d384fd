"""Delivery-time model selection using walk-forward validation."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.regression import (
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, isnotnull

from tiffin.models.delivery_time import (
    DELIVERY_TIME_MODEL,
    encode_orders,
    compute_error_metrics,
)
from tiffin.models.event_model import EventModel, save_metrics
from tiffin.models.examples import get_created_orders
from tiffin.operators.frames import create_small_df
from tiffin.operators.overlap import run_concurrently
from tiffin.sources.lake import Lake
from tiffin.sources.scratch import materialize

TRIAL_LOG = "models/delivery_time_trials"
_TRIAL_FIELDS = {
    "family": "string",
    "settings": "string",
    "fold_no": "int",
    "test_from": "timestamp",
    "test_rows": "bigint",
    "mae_minutes": "double",
    "overall_mae_minutes": "double",
    "held_out": "boolean",
    "is_best": "boolean",
}


class Candidate(NamedTuple):
    """An MLlib regressor class and the hyperparameters to evaluate it with."""

    family: type[Estimator]
    settings: dict

    def described(self) -> tuple[str, str]:
        return self.family.__name__, ", ".join(
            f"{name}={value}" for name, value in self.settings.items()
        )


class Trial(NamedTuple):
    """The result of evaluating one candidate on one fold."""

    model: EventModel
    test_rows: int
    mae_minutes: float | None


CANDIDATES = (
    Candidate(LinearRegression, {"solver": "normal", "regParam": 0.01}),
    Candidate(LinearRegression, {"solver": "normal", "regParam": 1.0}),
    Candidate(
        GeneralizedLinearRegression,
        {"family": "gamma", "link": "log", "regParam": 0.001, "tol": 1e-3},
    ),
    Candidate(RandomForestRegressor, {"numTrees": 20, "maxDepth": 6, "seed": 1}),
    Candidate(GBTRegressor, {"maxIter": 5, "maxDepth": 4, "stepSize": 0.25, "seed": 1}),
)


def run_model_search(
    lake: Lake,
    silver: DataFrame,
    cutoffs: Sequence[datetime],
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Evaluate each candidate on the folds, save the best as the delivery-time model, and return the trials.

    Each fold trains on deliveries before its cutoff and tests on orders created between that cutoff and the
    next. The best candidate has the lowest MAE across all folds except the last. The last fold is the
    holdout: it trains the saved model and measures its error without selection bias.
    The trials are also appended to the lake's trial log.
    """
    if len(cutoffs) < 2:
        raise ValueError(
            "a search needs a fold to choose on and a later one to hold out"
        )
    spark = silver.sparkSession
    orders = materialize(get_created_orders(silver), "orders")
    cutoffs = sorted(cutoffs)
    tuning_df = orders.filter(col("delivered_ts") < cutoffs[-1])
    trials = list(
        zip(
            *(
                _run_fold(silver, tuning_df, start, end, candidates)
                for start, end in pairwise(cutoffs)
            )
        )
    )
    maes = [_weighted_mae(candidate_trials) for candidate_trials in trials]
    best_idx = maes.index(min(maes))
    (holdout_trial,) = _run_fold(
        silver, orders, cutoffs[-1], None, [candidates[best_idx]]
    )
    trials[best_idx] += (holdout_trial,)

    rows = [
        (
            *candidate.described(),
            fold + 1,
            cutoffs[fold],
            *trial[1:],
            mae,
            trial is holdout_trial,
            idx == best_idx,
        )
        for idx, (candidate, mae) in enumerate(zip(candidates, maes))
        for fold, trial in enumerate(trials[idx])
    ]
    trials_df = create_small_df(spark, rows, _TRIAL_FIELDS)
    lake.table(TRIAL_LOG).append(
        trials_df.withColumn("searched_at", current_timestamp())
    )
    model_path = holdout_trial.model.save(lake.model_root(DELIVERY_TIME_MODEL))
    family, settings = candidates[best_idx].described()
    save_metrics(
        spark,
        model_path,
        {
            "family": family,
            "settings": settings,
            "mae_minutes": holdout_trial.mae_minutes,
        },
    )
    return trials_df


def _run_fold(
    silver: DataFrame,
    orders: DataFrame,
    start: datetime,
    end: datetime | None,
    candidates: Sequence[Candidate],
) -> list[Trial]:
    """Encode the fold once, then fit and evaluate the candidates concurrently."""
    encoding, encoded_df = encode_orders(silver, orders, start)
    test_orders = orders.filter(isnotnull("minutes") & (col("event_ts") >= start))
    if end is not None:
        test_orders = test_orders.filter(col("event_ts") < end)
    train_df = materialize(encoded_df.select("features", "label"), "training")
    test_df = materialize(
        encoding.encode(test_orders).select("features", "minutes"), "testing"
    )

    def run_trial(candidate: Candidate) -> Trial:
        model = EventModel.fit(
            candidate.family(**candidate.settings), encoding, train_df
        )
        return Trial(model, **compute_error_metrics(model.predict_encoded(test_df)))

    return run_concurrently(
        silver.sparkSession,
        *(partial(run_trial, candidate) for candidate in candidates),
    )


def _weighted_mae(trials: Sequence[Trial]) -> float:
    scored = [trial for trial in trials if trial.test_rows]
    if not scored:
        raise ValueError("no fold has a delivery to test on")
    return sum(trial.mae_minutes * trial.test_rows for trial in scored) / sum(
        trial.test_rows for trial in scored
    )
