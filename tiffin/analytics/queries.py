"""Entry points that run each report on the Silver extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.analytics import customers, drivers, orders, places, restaurants
from tiffin.sources.extracts import SILVER, read
from tiffin.sources.lake import Lake


def order_lifecycle_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its current status and status timestamps."""
    return orders.lifecycle_snapshot(read(spark, data_dir, SILVER))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each status for each order."""
    return orders.status_history(read(spark, data_dir, SILVER))


def order_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order funnel per restaurant and day."""
    return orders.daily_funnel(read(spark, data_dir, SILVER))


def order_performance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order-level metrics by restaurant and day, with subtotals and a grand total."""
    return orders.performance_totals(read(spark, data_dir, SILVER))


def approx_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 minutes per restaurant and delivery stage."""
    return orders.stage_durations(read(spark, data_dir, SILVER))


def eta_accuracy_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quoted ETAs with actual delivery times per restaurant."""
    return restaurants.quote_accuracy(read(spark, data_dir, SILVER))


def eta_revision_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of revised ETAs per restaurant and order status."""
    return restaurants.quote_revisions(read(spark, data_dir, SILVER))


def restaurant_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute restaurant metrics over a 24-hour window that slides hourly."""
    return restaurants.rolling_metrics(read(spark, data_dir, SILVER))


def restaurant_daily_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten restaurants by volume."""
    return restaurants.daily_leaders(read(spark, data_dir, SILVER))


def driver_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time spent on orders and peak load per driver and day."""
    return drivers.daily_utilization(read(spark, data_dir, SILVER))


def dispatch_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group restaurants and drivers into markets that share delivery capacity."""
    return drivers.markets(read(spark, data_dir, SILVER))


def customer_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by weekly cohort."""
    return customers.weekly_retention(read(spark, data_dir, SILVER))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store customer sketches per restaurant and day, then estimate daily and 7-day active customers from them."""
    return customers.publish_active_customers(
        Lake.scratch(spark), read(spark, data_dir, SILVER)
    )


def delivery_time_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride time and speed by distance and hour of day."""
    return places.ride_times(read(spark, data_dir, SILVER))


def demand_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-demand grid cells into hotspots."""
    return places.hotspots(read(spark, data_dir, SILVER))
