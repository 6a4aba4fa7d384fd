"""Feature monitoring: distribution drift, pairwise correlations and training-serving skew."""

from collections.abc import Sequence
from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
    when,
    zip_with,
)

from tiffin.functions.times import utc_date
from tiffin.operators.ordered import with_running_aggregates

_DECILES = 10
_BINS = _DECILES + 1


def compute_population_stability(
    df: DataFrame, features: Sequence[str], baseline_end: datetime
) -> DataFrame:
    """Compute the population stability index (PSI) against the baseline for each feature and later day.

    The bins are the baseline's exact deciles plus a null bin, with 0.5 added to each count for smoothing.
    A value's decile is derived from the number of baseline values below it, so a single running count
    over the distinct values assigns bins for all days without computing the bin edges.
    """
    event_date = when(col("event_ts") >= baseline_end, utc_date("event_ts"))
    numeric_df = df.select(
        event_date.alias("event_date"), *(col(name).cast("double") for name in features)
    )
    unpivoted_df = numeric_df.unpivot(
        "event_date", list(features), "feature_name", "value"
    )
    counts_df = unpivoted_df.groupBy("feature_name", "value", "event_date").agg(
        count("*").alias("rows")
    )

    # Each value's baseline row sorts last, so its other rows count only strictly smaller baseline values.
    weighted_df = counts_df.withColumn(
        "weight", expr("if(event_date IS NULL AND value IS NOT NULL, rows, 0)")
    )
    weight = col("weight")
    cumulative_df = with_running_aggregates(
        weighted_df,
        ["feature_name"],
        ["value", "weight"],
        sums={"so_far": weight},
        totals={"n": weight},
    )
    decile_sql = f"least((so_far - weight) * {_DECILES} div n, {_DECILES - 1})"
    binned_df = cumulative_df.filter("n > 0").withColumn(
        "bin", expr(f"if(value IS NULL, {_DECILES}, {decile_sql})")
    )

    shares_sql = ", ".join(
        f"(sum(if(bin = {n}, rows, 0)) + 0.5D) / (sum(rows) + {_BINS / 2}D)"
        for n in range(_BINS)
    )
    distributions_df = binned_df.groupBy("feature_name", "event_date").agg(
        F.sum("rows").alias("row_count"), expr(f"array({shares_sql})").alias("shares")
    )
    baseline_shares = first("shares").over(
        Window.partitionBy("feature_name").orderBy(asc_nulls_first("event_date"))
    )
    psi_terms = zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    comparison_df = distributions_df.withColumn("baseline", baseline_shares).filter(
        isnotnull("event_date")
    )
    return comparison_df.select(
        "feature_name", "event_date", "row_count", psi.alias("psi")
    )


def compute_pairwise_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each feature pair in one scan, using rows where both are non-null.

    The correlation is null if either feature is constant over those rows.
    """

    def build_pair_summary(feature_a: str, feature_b: str) -> Column:
        both_not_null = isnotnull(feature_a) & isnotnull(feature_b)
        a, b = (
            when(both_not_null, col(name).cast("double"))
            for name in (feature_a, feature_b)
        )
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        correlation = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
        return struct(
            lit(feature_a).alias("feature_a"),
            lit(feature_b).alias("feature_b"),
            count(a).alias("pair_rows"),
            when(both_vary, greatest(lit(-1.0), least(lit(1.0), correlation))).alias(
                "correlation"
            ),
        )

    summaries = array(
        *(build_pair_summary(*pair) for pair in combinations(features, 2))
    )
    return df.agg(summaries.alias("summaries")).select(inline("summaries"))


def compute_training_serving_skew(
    df: DataFrame, features: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Measure how often and by how much each feature in the ``stored`` struct differs from its top-level column.

    A model trained on the stored values sees these differences at serving time. A null on only one
    side counts as a mismatch but is excluded from the mean and maximum absolute difference.
    """

    def build_skew_summary(feature: str) -> Column:
        training_value = col(f"stored.{feature}").cast("double")
        serving_value = col(feature).cast("double")
        abs_diff = F.abs(training_value - serving_value)
        return struct(
            lit(feature).alias("feature_name"),
            count("*").alias("row_count"),
            count_if(
                (abs_diff > tolerance)
                | (training_value.isNull() != serving_value.isNull())
            ).alias("differing_rows"),
            avg(abs_diff).alias("mean_gap"),
            F.max(abs_diff).alias("max_gap"),
        )

    summaries_df = df.agg(array(*map(build_skew_summary, features)).alias("summaries"))
    return summaries_df.select(inline("summaries")).filter("row_count > 0")
