"""Ordinary least squares on a few columns, as a baseline that other models have to beat."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop

from tiffin.operators.frames import create_small_df
from tiffin.plans.gold import MODEL_FEATURES
from tiffin.sources.lake import Lake

QUOTE_BASELINE_TABLE = "models/quote_baseline"

# Features count as collinear when their correlation matrix has an eigenvalue below this.
_COLLINEARITY_THRESHOLD = 1e-11
_COEFFICIENT_FIELDS = {
    "term": "string",
    "coefficient": "double",
    "training_rows": "bigint",
    "rmse": "double",
}


def save_quote_baseline(lake: Lake, features_df: DataFrame) -> DataFrame:
    """Regress the quoted ETA on the three Gold features, overwrite the saved coefficients, and return them."""
    model_table = lake.table(QUOTE_BASELINE_TABLE)
    model_table.overwrite(fit_least_squares(features_df, "eta_minutes", MODEL_FEATURES))
    return model_table.read()


def fit_least_squares(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Return the OLS intercept and feature coefficients, with the training row count and RMSE.

    The fit is derived from means and covariances computed in a single pass. If the solution is not
    unique, the coefficients and RMSE are null; MLlib would silently return one of the solutions.
    """
    columns = [*feature_cols, label_col]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    non_null_df = df.select(*(col(name).cast("double") for name in columns)).dropna()
    moments = non_null_df.agg(
        count("*").alias("rows"),
        array(*(F.min(name) < F.max(name) for name in feature_cols)).alias("varies"),
        array(*map(avg, columns)).alias("means"),
        array(*(covar_pop(columns[i], columns[j]) for i, j in index_pairs)).alias(
            "covariances"
        ),
    ).first()

    coefficients, rmse = [None] * len(columns), None
    if all(moments.varies):
        covariance = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(index_pairs, moments.covariances):
            covariance[i, j] = covariance[j, i] = value
        coefficients, rmse = _solve_normal_equations(
            np.array(moments.means), covariance
        ) or (coefficients, rmse)
    terms = [
        (term, value, moments.rows, rmse)
        for term, value in zip(["intercept", *feature_cols], coefficients)
    ]
    return create_small_df(df.sparkSession, terms, _COEFFICIENT_FIELDS)


def _solve_normal_equations(
    means: np.ndarray, covariance: np.ndarray
) -> tuple[list[float], float] | None:
    """Solve the normal equations on standardised features. The label is the last column."""
    scale = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_THRESHOLD:
        return None
    label_covariance = covariance[:-1, -1]
    slopes = np.linalg.solve(correlation, label_covariance / scale) / scale
    residual_variance = max(covariance[-1, -1] - slopes @ label_covariance, 0.0)
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], float(
        np.sqrt(residual_variance)
    )
