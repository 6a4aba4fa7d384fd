"""Jobs that build the marts from the stored Gold tables."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    when,
)

from tiffin.functions.times import to_micros, utc_date
from tiffin.jobs.exchange import refresh_table_views
from tiffin.operators.frames import max_timestamp_micros
from tiffin.operators.joins import null_safe_join
from tiffin.plans.marts import (
    aggregate_daily_performance,
    build_feature_facts,
    build_order_facts,
    build_recent_order_facts,
    staged_features,
    staged_metrics,
)
from tiffin.sources.lake import Lake

# The high-water mark of an empty mart.
INITIAL_HIGH_WATER_MARK = datetime(1900, 1, 1, tzinfo=UTC)


def read_staging_views(
    lake: Lake, extra: Mapping[str, str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the staging views of the current Gold features and hourly metrics.

    Also includes the ``extra`` metrics, ``status`` for tie-breaking and ``window_date`` for file skipping.
    """
    features = staged_features(lake.eta_features.read(), "status")
    return features, staged_metrics(
        lake.hourly_metrics.read(), *(extra or {}).values(), "window_date"
    )


def rebuild_feature_mart(
    lake: Lake, extra: Mapping[str, str] | None = None, half_open: bool = False
) -> None:
    """Overwrite the feature mart with every event, not only the latest per order."""
    lake.feature_mart.overwrite(
        build_feature_facts(*read_staging_views(lake, extra), extra, half_open)
    )
    refresh_table_views(lake, "fct_eta_features")


def full_refresh_feature_mart(lake: Lake) -> None:
    """Overwrite the feature mart with the latest event per order, clearing any incremental drift."""
    lake.feature_mart.overwrite(_recompute_order_facts(lake))
    refresh_table_views(lake, "fct_eta_features")


def update_feature_mart(
    lake: Lake,
    look_back: timedelta = timedelta(0),
    extra: Mapping[str, str] | None = None,
) -> None:
    """Upsert events newer than the mart's high-water mark, keyed by order.

    Late events that reach Gold after the high-water mark has passed them are skipped unless they
    fall within ``look_back``. ``extra`` maps additional mart columns to hourly metrics; these are
    added to the stored mart without rewriting it.
    """
    high_water_mark = _get_high_water_mark(lake, look_back)
    features, metrics = read_staging_views(lake, extra)
    recent_metrics = metrics.filter(col("window_date") >= utc_date(high_water_mark))
    lake.feature_mart.upsert(
        build_order_facts(
            features.filter(col("event_ts") > high_water_mark), recent_metrics, extra
        )
    )
    refresh_table_views(lake, "fct_eta_features")


def advance_feature_mart(
    lake: Lake, silver: DataFrame, look_back: timedelta = timedelta(0)
) -> None:
    """Upsert directly from Silver the rows that ``update_feature_mart`` would after a full Gold build.

    Features are computed only for the events being upserted, and Gold is neither read nor written.
    """
    lake.feature_mart.upsert(
        build_recent_order_facts(silver, _get_high_water_mark(lake, look_back))
    )
    refresh_table_views(lake, "fct_eta_features")


def build_daily_mart(lake: Lake) -> None:
    """Overwrite the daily restaurant mart."""
    lake.daily_mart.overwrite(
        aggregate_daily_performance(staged_metrics(lake.hourly_metrics.read()))
    )
    refresh_table_views(lake, "dim_restaurant_daily_performance")


def feature_mart_drift(lake: Lake, tolerance: float = 1e-9) -> DataFrame:
    """Return the orders that differ between the incremental mart and a full refresh from Gold.

    An order is ``missing``, stuck on an ``older_event``, or has ``stale_values`` for the correct
    event. If many orders differ, run ``full_refresh_feature_mart``.
    """
    expected = _recompute_order_facts(lake)
    stored = lake.feature_mart.read().select(
        "order_id", struct(*expected.columns).alias("held")
    )

    match_conditions = [
        (
            f"(held.{name} <=> {name} OR abs(held.{name} - {name}) <= {tolerance})"
            if dtype == "double"
            else f"held.{name} <=> {name}"
        )
        for name, dtype in expected.dtypes
    ]
    comparison = expected.join(stored, "order_id", "left").selectExpr(
        "order_id",
        f"""CASE WHEN held IS NULL THEN 'missing'
                 WHEN held.event_ts <> event_ts THEN 'older_event'
                 WHEN ({" AND ".join(match_conditions)}) IS NOT TRUE THEN 'stale_values'
            END AS finding""",
        "held.event_ts AS stored_event_ts",
        "event_ts AS fresh_event_ts",
    )
    return comparison.filter(isnotnull("finding"))


def find_restated_days(lake: Lake, previous: DataFrame) -> DataFrame:
    """Return the rows of a previous daily mart snapshot that late or corrected events have since changed.

    A day is marked ``revised``, or ``withdrawn`` if it has no events left. New days are not reported.
    """
    join_keys = ["restaurant_id", "order_date"]
    metrics_struct = struct(*previous.drop(*join_keys).columns)
    current = lake.daily_mart.read().select(*join_keys, metrics_struct.alias("now"))
    comparison = null_safe_join(
        previous.select(*join_keys, metrics_struct.alias("before")),
        current,
        join_keys,
        "left",
    )
    return comparison.filter("NOT before <=> now").select(
        *join_keys,
        when(isnull("now"), "withdrawn").otherwise("revised").alias("change"),
        *(
            col(f"{version}.{metric}").alias(f"{metric}_{version}")
            for metric in previous.drop(*join_keys).columns
            for version in ("before", "now")
        ),
    )


def _get_high_water_mark(lake: Lake, look_back: timedelta) -> Column:
    mart = lake.feature_mart
    max_event_micros = (
        max_timestamp_micros(mart.read(), "event_ts") if mart.exists() else None
    )
    return (
        lit(INITIAL_HIGH_WATER_MARK)
        if max_event_micros is None
        else timestamp_micros(lit(max_event_micros - to_micros(look_back)))
    )


def _recompute_order_facts(lake: Lake) -> DataFrame:
    """Return the rows that an initial run of ``update_feature_mart`` would write from current Gold."""
    features, metrics = read_staging_views(lake)
    return build_order_facts(
        features.filter(col("event_ts") > INITIAL_HIGH_WATER_MARK), metrics
    )
