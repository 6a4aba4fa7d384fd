"""Feature encoding, MLlib training and persistence for models that predict a single value from an order event.

Features include the quoted time, distance from the restaurant, order value, time of day and the
restaurant's deviation from the training means. Per-restaurant statistics are stored in a table that
is joined to the events rather than in a coefficient vector, so the model scales with the data.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import ClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    isnotnull,
    lit,
    ln,
    log1p,
    nullif,
    pmod,
    unix_micros,
    when,
    zeroifnull,
)

from tiffin.domain import PICKED_UP, status_is
from tiffin.functions.geo import great_circle_km, is_valid_position
from tiffin.functions.times import DAY, to_micros
from tiffin.operators.joins import lookup_join
from tiffin.operators.latest import get_latest_per_key
from tiffin.sources.files import Folder
from tiffin.sources.scratch import materialize

# Event columns used as model inputs.
EVENT_COLUMNS = (
    "order_id",
    "status",
    "restaurant_id",
    "event_ts",
    "eta_minutes",
    "order_value_usd",
    "lat",
    "lng",
)

# Quotes and distances are log-transformed. Their influence grows up to roughly this deviation from the mean and
# then decays, so bad source data, such as a position on another continent, is effectively treated as the mean.
FADE_BEYOND = 1.5
# Pseudo-count used to shrink each restaurant's means towards the overall means.
PRIOR_EVENT_COUNT = 5
DAILY_HARMONICS = 4

_RADIANS_PER_MICRO = 2 * math.pi / to_micros(DAY)
_PROFILE_COLUMNS = ("label", "quote", "km")
_PROFILE_KEY = ["restaurant_id", "status"]
_SETTINGS_FILE = "settings.json"


def estimate_restaurant_locations(events: DataFrame) -> DataFrame:
    """Estimate each restaurant's location as the mean pickup position in its busiest grid cell (about 1 km wide)."""
    pickups = events.filter(
        status_is(PICKED_UP) & isnotnull("restaurant_id") & is_valid_position()
    )
    grid_cells = pickups.groupBy(
        "restaurant_id", F.expr("floor(lat * 100)"), F.expr("floor(lng * 100)")
    ).agg(
        count("*").alias("pickups"),
        avg("lat").alias("home_lat"),
        avg("lng").alias("home_lng"),
    )
    candidates = grid_cells.select("restaurant_id", "pickups", "home_lat", "home_lng")
    return get_latest_per_key(
        candidates, ["restaurant_id"], ["pickups", "home_lat", "home_lng"]
    ).drop("pickups")


@dataclass(frozen=True)
class EncodingSettings:
    """Encoding metadata: the training means per status and the names of extra feature columns."""

    means: dict[str, dict[str, float]]
    extra: list[str]


@dataclass(frozen=True)
class Encoding:
    """Encodes events as feature vectors."""

    settings: EncodingSettings
    profiles: DataFrame

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        restaurant_locations: DataFrame,
        extra: Sequence[str] = (),
    ) -> tuple["Encoding", DataFrame]:
        """Fit an encoding on events with a ``label`` and return it together with the encoded events.

        ``extra`` lists non-null numeric columns to pass through as features.
        """
        located_examples = lookup_join(
            examples,
            materialize(restaurant_locations, "homes"),
            ["restaurant_id"],
            spread_by=["order_id"],
        )
        base_features = materialize(_measured(located_examples), "examples")
        status_means = base_features.groupBy("status").agg(
            *(zeroifnull(avg(name)).alias(name) for name in _PROFILE_COLUMNS)
        )
        means = {
            row.status: {name: row[name] for name in _PROFILE_COLUMNS}
            for row in status_means.collect()
        }
        if not means:
            raise ValueError("there are no examples to train on")
        profiles = (
            base_features.filter(isnotnull("restaurant_id"))
            .groupBy(*_PROFILE_KEY)
            .agg(
                F.max("home_lat").alias("home_lat"),
                F.max("home_lng").alias("home_lng"),
                *(F.sum(name).alias(f"{name}_sum") for name in _PROFILE_COLUMNS),
                *(count(name).alias(f"{name}_count") for name in _PROFILE_COLUMNS),
            )
        )
        encoding = cls(
            EncodingSettings(dict(sorted(means.items())), list(extra)),
            materialize(profiles, "profiles"),
        )

        # Leave-one-out encoding: exclude each example from its restaurant's statistics to avoid target leakage.
        leave_one_out = encoding._profiled(
            base_features.drop("home_lat", "home_lng")
        ).withColumns(
            {
                f"{name}_sum": F.expr(f"{name}_sum - zeroifnull({name})")
                for name in _PROFILE_COLUMNS
            }
            | {
                f"{name}_count": F.expr(f"{name}_count - int({name} IS NOT NULL)")
                for name in _PROFILE_COLUMNS
            }
        )
        return encoding, encoding._vectorised(leave_one_out, examples.columns)

    def encode(self, events: DataFrame) -> DataFrame:
        """Add ``features`` to a batch or streaming DataFrame. Null or unseen values are treated as average."""
        return self._vectorised(_measured(self._profiled(events)), events.columns)

    def _profiled(self, events: DataFrame) -> DataFrame:
        return lookup_join(events, self.profiles, _PROFILE_KEY, spread_by=["order_id"])

    def _vectorised(
        self, events_with_profiles: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Assemble the feature vector with one block per status, so a single fit learns a model per status."""
        means = self.settings.means
        status_index = (
            nullif(array_position(lit(list(means)), col("status")), lit(0)).cast("int")
            - 1
        )
        feature_inputs = events_with_profiles.withColumns(
            {
                "place": status_index,
                "turn": pmod(unix_micros("event_ts"), lit(to_micros(DAY)))
                * _RADIANS_PER_MICRO,
            }
            | {
                f"{name}_mean": lit([mean[name] for mean in means.values()])[
                    status_index
                ]
                for name in _PROFILE_COLUMNS
            }
        )
        feature_exprs = [
            "1",
            "ln(1 + greatest(order_value_usd, 0))",
            *(
                f"{trig_fn}({n} * turn)"
                for n in range(1, DAILY_HARMONICS + 1)
                for trig_fn in ("sin", "cos")
            ),
            *self.settings.extra,
            *(
                f"({deviation}) / (1 + pow(({deviation}) / {FADE_BEYOND}, 8))"
                for deviation in ("quote - quote_mean", "km - km_mean")
            ),
            *(
                f"({name}_sum - {name}_count * {name}_mean) / ({name}_count + {PRIOR_EVENT_COUNT})"
                for name in _PROFILE_COLUMNS
            ),
        ]
        block_sql = ", ".join(f"coalesce({expr}, 0D)" for expr in feature_exprs)
        vector_size = len(feature_exprs) * len(means)
        block_size = len(feature_exprs)
        features = F.expr(
            f"""if(place IS NULL, array_repeat(0D, {vector_size}), concat(
                  array_repeat(0D, place * {block_size}), array({block_sql}), array_repeat(0D, {vector_size} - (place + 1) * {block_size})))"""
        )
        return feature_inputs.select(
            *passthrough_cols, array_to_vector(features).alias("features")
        )


@dataclass(frozen=True)
class EventModel:
    """A feature encoding and the MLlib model trained on its output."""

    encoding: Encoding
    fitted: Model

    @classmethod
    def fit(
        cls, estimator: Estimator, encoding: Encoding, encoded: DataFrame
    ) -> "EventModel":
        return cls(encoding, estimator.fit(encoded.select("features", "label")))

    def predict(self, events: DataFrame) -> DataFrame:
        """Add ``prediction`` to a batch or streaming DataFrame. For classifiers, it is the probability of label 1."""
        return self.predict_encoded(self.encoding.encode(events))

    def predict_encoded(self, encoded: DataFrame) -> DataFrame:
        is_classifier = isinstance(self.fitted, ClassificationModel)
        prediction = (
            vector_to_array(col("probability"))[1]
            if is_classifier
            else col("prediction")
        )
        return self.fitted.transform(encoded).select(
            *encoded.drop("features").columns, prediction.alias("prediction")
        )

    def save(self, root: str) -> str:
        """Save the model to a new timestamped directory under ``root`` and return its path.

        The settings file is written last, so its presence marks a complete save.
        """
        spark = self.encoding.profiles.sparkSession
        path = f"{root}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
        self.fitted.save(f"{path}/fitted")
        self.encoding.profiles.write.parquet(f"{path}/profiles")
        Folder(spark, path).publish_text(
            _SETTINGS_FILE, json.dumps(asdict(self.encoding.settings), indent=2)
        )
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EventModel":
        """Load a model from a path returned by ``save``."""
        settings = EncodingSettings(
            **json.loads(Folder(spark, path).read_text(_SETTINGS_FILE))
        )
        encoding = Encoding(settings, spark.read.parquet(f"{path}/profiles"))
        return cls(
            encoding, DefaultParamsReader.loadParamsInstance(f"{path}/fitted", spark)
        )


def get_latest_model_path(spark: SparkSession, root: str) -> str:
    """Return the path of the latest fully saved model under ``root``."""
    folder = Folder(spark, root)
    for name in reversed(folder.names("*")):
        if folder.exists(f"{name}/{_SETTINGS_FILE}"):
            return f"{folder.path}/{name}"
    raise FileNotFoundError(f"no model has been saved under {root}")


def save_metrics(spark: SparkSession, path: str, metrics: Mapping[str, object]) -> None:
    """Put a saved model's test figures beside it, as ``figures.json``."""
    Folder(spark, path).publish_text(
        "figures.json", json.dumps(dict(metrics), indent=2, default=str)
    )


def _measured(located_events: DataFrame) -> DataFrame:
    distance_km = great_circle_km("lat", "lng", "home_lat", "home_lng")
    return located_events.withColumns(
        {
            "quote": ln("eta_minutes"),
            "km": when(is_valid_position(), log1p(distance_km)),
        }
    )
