"""Predict the probability that a new order will be canceled."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tiffin.models.event_model import (
    Encoding,
    EventModel,
    estimate_restaurant_locations,
    save_metrics,
)
from tiffin.models.examples import get_created_orders
from tiffin.sources.scratch import materialize

CANCEL_RISK_MODEL = "cancel_risk"


def train_and_score(silver: DataFrame, cutoff: datetime, model_root: str) -> DataFrame:
    """Fit a logistic regression, save it with its test metrics, and score orders created at or after the cutoff.

    Training uses only events before the cutoff, so an order canceled later is labelled as not canceled.
    """
    orders = materialize(get_created_orders(silver), "orders")
    is_before_cutoff = col("event_ts") < cutoff
    examples = orders.filter(is_before_cutoff).withColumn(
        "label", when(col("canceled_ts") < cutoff, 1.0).otherwise(0.0)
    )
    encoding, encoded = Encoding.fit(
        examples,
        estimate_restaurant_locations(silver.filter(is_before_cutoff)),
        extra=["rush"],
    )
    model = EventModel.fit(
        LogisticRegression(family="binomial", regParam=0.01, tol=1e-4),
        encoding,
        encoded,
    )
    model_path = model.save(model_root)

    predictions = model.predict(orders.filter(~is_before_cutoff)).selectExpr(
        "order_id", "canceled_ts IS NOT NULL AS canceled", "prediction AS cancel_risk"
    )
    scored = materialize(predictions, "risks")
    save_metrics(
        silver.sparkSession,
        model_path,
        {"cutoff": cutoff, **_compute_test_metrics(scored)},
    )
    return scored


def _compute_test_metrics(scored: DataFrame) -> dict[str, float | None]:
    labelled = scored.withColumn("label", col("canceled").cast("double"))
    metrics = labelled.selectExpr(
        "count(*) AS test_rows",
        "avg(label) AS canceled_share",
        "avg(cancel_risk) AS mean_risk",
    ).first()
    has_both_classes = metrics.test_rows and 0 < metrics.canceled_share < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="cancel_risk").evaluate(labelled)
        if has_both_classes
        else None
    )
    return {**metrics.asDict(), "area_under_roc": auc}
