"""Live views for real-time prediction: feature enrichment and model scoring of order events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import DataStreamWriter

from tiffin.domain import (
    INGESTION_ORDER,
    KAFKA_POSITION_COLUMNS,
    OPEN_STATUSES,
    STEP_KEY,
    status_is,
)
from tiffin.features.serving import DRIVER_LOOKUP, RESTAURANT_LOOKUP
from tiffin.models.delivery_time import REMAINING_TIME_MODEL, predicted_minutes
from tiffin.models.event_model import EVENT_COLUMNS, EventModel, get_latest_model_path
from tiffin.operators.joins import fits_broadcast, lookup_join
from tiffin.operators.latest import get_latest_per_key
from tiffin.plans.gold import FEATURE_DEFAULTS, MODEL_FEATURES
from tiffin.sources.lake import Lake
from tiffin.sources.table import Batch
from tiffin.streaming.view import AppendOnlyView, LiveView


class EnrichedEvents(LiveView):
    """Bronze events for open orders, enriched with the published driver and restaurant features.

    The lookup tables are reloaded for every micro-batch, so new features take effect without a restart.
    """

    name = "enriched_events"
    columns = (
        *KAFKA_POSITION_COLUMNS,
        *STEP_KEY,
        "restaurant_id",
        "driver_id",
        "eta_minutes",
    )

    def __init__(self, lake: Lake):
        super().__init__(lake)
        # Cached size checks: lookup table name -> (last checked commit number, small enough to broadcast).
        self._measured: dict[str, tuple[int, bool]] = {}

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        open_orders = df.filter(isnotnull("order_id") & status_is(*OPEN_STATUSES))
        return {self.name: self.batch_writer(open_orders, self._append)}

    def _append(self, events: DataFrame, batch: Batch) -> None:
        for table_name, join_key in (
            (DRIVER_LOOKUP, "driver_id"),
            (RESTAURANT_LOOKUP, "restaurant_id"),
        ):
            commit = self.lake.table(table_name).last_commit()
            features = self.lake.table(table_name).read(commit)
            if (
                table_name not in self._measured
                or self._measured[table_name][0] != commit.number
            ):
                self._measured[table_name] = commit.number, fits_broadcast(features)
            events = lookup_join(
                events,
                features,
                [join_key],
                spread_by=KAFKA_POSITION_COLUMNS,
                fits=self._measured[table_name][1],
            )
        self.table.append(
            events.fillna(FEATURE_DEFAULTS).select(*self.columns, *MODEL_FEATURES),
            batch,
        )


class RemainingTimes(AppendOnlyView):
    """Predicted minutes until delivery for each Silver event of an open order.

    The stream is stateless. At startup it loads the latest model that ``train_remaining_time`` saved in the lake.
    Corrected events are rescored, and ``read`` returns the latest prediction for each order step.
    """

    name = "remaining_times"
    columns = (*EVENT_COLUMNS, *INGESTION_ORDER)

    def derive(self, df: DataFrame) -> DataFrame:
        spark = self.lake.spark
        model = EventModel.load(
            spark,
            get_latest_model_path(spark, self.lake.model_root(REMAINING_TIME_MODEL)),
        )
        predictions = model.predict(df.filter(status_is(*OPEN_STATUSES)))
        return predictions.select(
            *STEP_KEY,
            "event_ts",
            predicted_minutes().alias("predicted_remaining"),
            *INGESTION_ORDER
        )

    def read(self) -> DataFrame:
        return get_latest_per_key(super().read(), STEP_KEY, INGESTION_ORDER).drop(
            *INGESTION_ORDER
        )
