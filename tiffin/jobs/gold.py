"""Full and incremental builds of the Gold tables from Silver."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_date

from tiffin.functions.times import DAY, EPOCH, period_number, shift_timestamp, utc_date
from tiffin.jobs.exchange import refresh_table_views
from tiffin.operators.frames import union_by_name
from tiffin.operators.overlap import run_concurrently
from tiffin.plans.gold import HOUR_KEY, eta_features, hourly_metrics, with_hour
from tiffin.quality.gate import check_silver, raise_on_failed_checks
from tiffin.sources.lake import Lake
from tiffin.sources.scratch import materialize
from tiffin.sources.silver import REPLACED
from tiffin.sources.table import Commit

GATE_STEP = "quality_gate"


def build_gold(
    lake: Lake,
    silver: DataFrame | None = None,
    extra_metrics: Mapping[str, Column] | None = None,
) -> None:
    """Overwrite the hourly metrics and then the features, both from the same Silver snapshot.

    Uses the lake's latest Silver snapshot unless ``silver`` is given. ``extra_metrics`` adds
    columns to the hourly table.
    """
    _write_gold(lake, *_pin_silver_snapshot(lake, silver), extra_metrics)


def build_gated_gold(
    lake: Lake,
    check_time: datetime | str | None = None,
    silver: DataFrame | None = None,
) -> None:
    """Run the quality gate as of ``check_time``, and build Gold from the validated snapshot.

    A failed gate raises ``QualityError`` before any write, leaving the last good Gold tables intact.
    """
    silver, commit_number = _pin_silver_snapshot(lake, silver)
    raise_on_failed_checks(GATE_STEP, check_silver(silver, check_time))
    _write_gold(lake, silver, commit_number)


def build_hourly_metrics(lake: Lake) -> None:
    """Overwrite only the hourly metrics, the daily mart's sole input."""
    _write_metrics(lake, *_pin_silver_snapshot(lake, None))


def refresh_changed_hours(
    lake: Lake,
    extra_metrics: Mapping[str, Column] | None = None,
    up_to: Commit | None = None,
) -> DataFrame:
    """Rewrite the hourly metrics only for days affected by Silver changes since the last build.

    Returns the affected restaurant hours: those that gained a row or contained a replaced row.
    The metrics table records its source Silver commit, so the next run recovers from an
    interrupted one and a repeated run is a no-op. ``up_to`` is the Silver commit to catch up to,
    and defaults to the latest.
    """
    silver, metrics = lake.silver, lake.hourly_metrics
    built_from = metrics.last_commit().built_from
    target_commit = up_to or silver.last_commit()
    if built_from is None:
        raise ValueError(
            "the hourly metrics were not built from this lake's Silver; build them in full first"
        )

    changes = silver.changes(built_from, target_commit)
    events = union_by_name(
        changes, changes.dropna(subset=REPLACED).select(f"{REPLACED}.*")
    )
    affected_hours = materialize(
        with_hour(events).select(*HOUR_KEY).distinct(), "touched"
    )
    # Collect epoch days rather than dates: a producer's clock may report a year outside Python's range.
    epoch_days = [
        day
        for (day,) in affected_hours.select(period_number("window_start", DAY))
        .distinct()
        .collect()
    ]
    if epoch_days:
        # This simple predicate is pushed down to the Parquet reader, which then skips older files.
        recent_events = silver.read(target_commit).filter(
            col("event_ts") >= shift_timestamp(lit(EPOCH), DAY, min(epoch_days))
        )
        updated_metrics = hourly_metrics(
            recent_events.filter(period_number("event_ts", DAY).isin(*epoch_days)),
            extra_metrics,
        )
        files = metrics.files_of(
            lambda df: df.filter(unix_date("window_date").isin(*epoch_days))
        )
        metrics.replace_files(
            files,
            metrics.in_even_files(with_window_date(updated_metrics)),
            built_from=target_commit.number,
        )
        refresh_table_views(lake, "restaurant_ops_metrics")
    return affected_hours


def with_window_date(df: DataFrame) -> DataFrame:
    """Add the date partition column for hourly tables; partitioning by hour would create small files."""
    return df.withColumn("window_date", utc_date("window_start"))


def _pin_silver_snapshot(
    lake: Lake, silver: DataFrame | None
) -> tuple[DataFrame, int | None]:
    """Return a Silver snapshot isolated from streaming writes, and its commit number if read from the lake."""
    if silver is not None:
        return silver, None
    commit = lake.silver.last_commit()
    return lake.silver.read(commit), commit.number


def _write_gold(
    lake: Lake,
    silver: DataFrame,
    commit_number: int | None,
    extra: Mapping[str, Column] | None = None,
) -> None:
    """Write both Gold tables, computing the counts for the features concurrently with the metrics write."""
    write_metrics = partial(_write_metrics, lake, silver, commit_number, extra)
    _, features = run_concurrently(
        lake.spark, write_metrics, partial(eta_features, silver)
    )
    lake.eta_features.overwrite(features, built_from=commit_number)
    refresh_table_views(lake, "eta_model_features")


def _write_metrics(
    lake: Lake,
    silver: DataFrame,
    commit_number: int | None,
    extra: Mapping[str, Column] | None = None,
) -> None:
    table = lake.hourly_metrics
    table.overwrite(
        table.in_even_files(with_window_date(hourly_metrics(silver, extra))),
        built_from=commit_number,
    )
    refresh_table_views(lake, "restaurant_ops_metrics")
