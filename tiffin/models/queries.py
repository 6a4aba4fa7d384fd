"""Model entry points. Each trains on a data directory's Silver extract and saves any artifacts to a scratch lake."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.times import WEEK
from tiffin.models import (
    attribution,
    backtest,
    cancellation,
    delivery_time,
    demand,
    linear,
    search,
    zones,
)
from tiffin.plans.gold import eta_features
from tiffin.sources.extracts import SILVER, read
from tiffin.sources.lake import Lake

# Models train on data before this timestamp and score the data after it.
TRAINING_CUTOFF = datetime(2026, 3, 16, tzinfo=UTC)


def eta_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the quoted ETA on the three Gold features by least squares, and save the coefficients."""
    return linear.save_quote_baseline(
        Lake.scratch(spark), eta_features(read(spark, data_dir, SILVER))
    )


def eta_model_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual delivery time for each order after the cutoff."""
    model_root = Lake.scratch(spark).model_root(delivery_time.DELIVERY_TIME_MODEL)
    return delivery_time.train_and_score(
        read(spark, data_dir, SILVER), TRAINING_CUTOFF, model_root
    )


def eta_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80% delivery-time prediction interval for each order after the cutoff."""
    return delivery_time.predict_delivery_intervals(
        read(spark, data_dir, SILVER), TRAINING_CUTOFF
    )


def eta_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a per-restaurant quote correction, refitted nightly, and return its daily error."""
    return backtest.quote_correction_errors(read(spark, data_dir, SILVER))


def eta_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trials of a model and hyperparameter search on two folds, with the last week held out."""
    cutoffs = [TRAINING_CUTOFF - WEEK, TRAINING_CUTOFF - WEEK / 2, TRAINING_CUTOFF]
    return search.run_model_search(
        Lake.scratch(spark), read(spark, data_dir, SILVER), cutoffs
    )


def cancel_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted cancellation risk and actual outcome for each order after the cutoff."""
    model_root = Lake.scratch(spark).model_root(cancellation.CANCEL_RISK_MODEL)
    return cancellation.train_and_score(
        read(spark, data_dir, SILVER), TRAINING_CUTOFF, model_root
    )


def restaurant_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual new orders per restaurant and hour for the week after the cutoff."""
    return demand.forecast_week_ahead(read(spark, data_dir, SILVER), TRAINING_CUTOFF)


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate restaurant and driver effects on delivery time, each controlling for the other."""
    return attribution.delay_effects(read(spark, data_dir, SILVER))


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order address to one of up to three delivery zones per restaurant."""
    return zones.zoned_orders(read(spark, data_dir, SILVER))
