"""Delivery time models: checkout estimates, prediction intervals and remaining time after each status change.

All models are trained only on events before a cutoff and tested on later events.
"""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
)

from tiffin.domain import OPEN_STATUSES
from tiffin.models.event_model import (
    Encoding,
    EventModel,
    estimate_restaurant_locations,
    save_metrics,
)
from tiffin.models.examples import get_created_orders, with_outcomes
from tiffin.operators.ordered import percentile_of_ranked, with_rank
from tiffin.sources.scratch import materialize

# Names of the two saved models in the data lake.
DELIVERY_TIME_MODEL = "delivery_time"
REMAINING_TIME_MODEL = "remaining_time"

# Lower bound for displayed predictions.
MIN_PREDICTED_MINUTES = 1.0


def make_ridge_regression(reg_param: float = 0.01) -> LinearRegression:
    """Create a ridge regression estimator that MLlib fits in a single pass over the data."""
    return LinearRegression(solver="normal", regParam=reg_param)


def label_events_before_cutoff(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return events for orders delivered before the cutoff, with ``log1p`` of the remaining minutes as ``label``.

    The log scale keeps deliveries confirmed hours late from dominating the fit without having to clip them.
    """
    completed_events = events.filter(
        isnotnull("minutes") & (col("delivered_ts") < cutoff)
    )
    return completed_events.withColumn("label", log1p("minutes"))


def encode_orders(
    silver: DataFrame, orders: DataFrame, cutoff: datetime
) -> tuple[Encoding, DataFrame]:
    """Fit an encoding on the orders from ``get_created_orders`` that were delivered before the cutoff."""
    restaurant_locations = estimate_restaurant_locations(
        silver.filter(col("event_ts") < cutoff)
    )
    return Encoding.fit(
        label_events_before_cutoff(orders, cutoff), restaurant_locations, extra=["rush"]
    )


def predicted_minutes() -> Column:
    """Convert the log-scale ``prediction`` to minutes, with a lower bound of ``MIN_PREDICTED_MINUTES``."""
    return greatest(expm1("prediction"), lit(MIN_PREDICTED_MINUTES))


def compute_error_metrics(scored: DataFrame) -> dict[str, float | None]:
    """Return the row count and mean absolute error for the scored orders that were delivered."""
    abs_error = F.abs(predicted_minutes() - col("minutes"))
    return (
        scored.agg(
            count("minutes").alias("test_rows"), avg(abs_error).alias("mae_minutes")
        )
        .first()
        .asDict()
    )


def train_and_score(silver: DataFrame, cutoff: datetime, model_root: str) -> DataFrame:
    """Train and save the checkout model, then reload it to score orders created at or after the cutoff."""
    spark = silver.sparkSession
    orders = materialize(get_created_orders(silver), "orders")
    model_path = EventModel.fit(
        make_ridge_regression(), *encode_orders(silver, orders, cutoff)
    ).save(model_root)

    scored = EventModel.load(spark, model_path).predict(
        orders.filter(col("event_ts") >= cutoff)
    )
    save_metrics(spark, model_path, {"cutoff": cutoff, **compute_error_metrics(scored)})
    return scored.select(
        "order_id",
        col("event_ts").alias("created_ts"),
        col("minutes").alias("actual_minutes"),
        predicted_minutes().alias("predicted_minutes"),
    )


def predict_delivery_intervals(
    silver: DataFrame, cutoff: datetime, tail_percent: int = 10
) -> DataFrame:
    """Return prediction intervals with ``tail_percent`` in each tail for orders created at or after the cutoff.

    The bounds scale the prediction by the corresponding percentiles of the actual-to-predicted ratio in
    the training data, so longer deliveries get wider intervals.
    """
    orders = materialize(get_created_orders(silver), "orders")
    encoding, encoded = encode_orders(silver, orders, cutoff)
    model = EventModel.fit(make_ridge_regression(), encoding, encoded)

    ratios = model.predict_encoded(encoded).select(
        "order_id", (col("minutes") / predicted_minutes()).alias("ratio")
    )
    percentile_exprs = (
        percentile_of_ranked("ratio", percent)
        for percent in (tail_percent, 100 - tail_percent)
    )
    lower_ratio, upper_ratio = (
        with_rank(ratios, [], ["ratio", "order_id"]).agg(*percentile_exprs).first()
    )
    return model.predict(orders.filter(col("event_ts") >= cutoff)).select(
        "order_id",
        col("minutes").alias("actual_minutes"),
        (predicted_minutes() * lower_ratio).alias("low_minutes"),
        (predicted_minutes() * upper_ratio).alias("high_minutes"),
    )


def train_remaining_time(silver: DataFrame, cutoff: datetime, model_root: str) -> None:
    """Train and save a model of the minutes remaining at any open status. Its only input is the event itself."""
    examples = label_events_before_cutoff(
        with_outcomes(silver.filter(col("event_ts") < cutoff), *OPEN_STATUSES), cutoff
    )
    EventModel.fit(
        make_ridge_regression(),
        *Encoding.fit(examples, estimate_restaurant_locations(examples))
    ).save(model_root)
