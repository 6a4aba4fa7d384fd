"""Feature queries, each run against the Silver extract in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.features import monitoring, point_in_time, serving, supply
from tiffin.plans.gold import MODEL_FEATURES, eta_features, hourly_metrics
from tiffin.plans.marts import NUMERIC_FACTS, build_feature_facts
from tiffin.sources.extracts import SILVER, read
from tiffin.sources.lake import Lake

BASELINE_END = datetime(2026, 3, 9, tzinfo=UTC)


def load_features_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver load and restaurant backlog as of each event."""
    return point_in_time.load_at_event(read(spark, data_dir, SILVER))


def on_time_rate_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant's rolling on-time rate as of each event."""
    return point_in_time.on_time_rate_at_event(read(spark, data_dir, SILVER))


def closed_hour_metrics_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant's metrics for the last completed hour as of each event."""
    return point_in_time.closed_hour_at_event(read(spark, data_dir, SILVER))


def fct_eta_features_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time correct feature mart, with one row per event."""
    return point_in_time.facts_at_event(read(spark, data_dir, SILVER))


def eta_feature_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure leakage by comparing each mart feature with its point-in-time value."""
    return point_in_time.leakage(read(spark, data_dir, SILVER))


def latest_restaurant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each restaurant's current features, and return the serving table."""
    return serving.publish_restaurant_features(
        Lake.scratch(spark), read(spark, data_dir, SILVER)
    ).read()


def nearby_driver_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drivers seen within 2 km of each new order in the preceding ten minutes."""
    return supply.drivers_near_orders(read(spark, data_dir, SILVER))


def eta_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each Gold feature's daily population stability index (PSI) against the first week."""
    features = eta_features(read(spark, data_dir, SILVER))
    return monitoring.compute_population_stability(
        features, ["eta_minutes", *MODEL_FEATURES], BASELINE_END
    )


def eta_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the full feature mart."""
    silver = read(spark, data_dir, SILVER)
    facts = build_feature_facts(eta_features(silver), hourly_metrics(silver))
    return monitoring.compute_pairwise_correlations(facts, NUMERIC_FACTS)
