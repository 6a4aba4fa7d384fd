"""Attribute delivery delays to restaurants and drivers.

Delivery time is modelled as the global mean plus a restaurant effect plus a driver effect. A ridge
penalty shrinks the effects of members (restaurants or drivers) with few deliveries towards zero.

There is one unknown per member, too many for a single node, so the normal equations are solved on
DataFrames. Driver effects have a closed form given the restaurant effects. Eliminating them leaves a
restaurant-only system, which preconditioned conjugate gradient solves in about a dozen iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tiffin.operators.frames import union_by_name
from tiffin.operators.joins import fits_broadcast, lookup_join
from tiffin.plans.orders import get_completed_deliveries
from tiffin.sources.scratch import materialize

MAX_ITERATIONS = 500


def delay_effects(
    silver: DataFrame, penalty: float = 50.0, tolerance_minutes: float = 1e-6
) -> DataFrame:
    """Return the delivery count, mean minutes and partner-adjusted minutes for each restaurant and driver.

    Every ``adjusted_minutes`` value is within ``tolerance_minutes`` of the exact solution.
    """
    deliveries = get_completed_deliveries(silver).dropna(
        subset=["restaurant_id", "driver_id"]
    )
    agg_exprs = F.count("*").alias("deliveries"), F.sum("minutes").alias("minutes")
    pairs = materialize(
        deliveries.groupBy("restaurant_id", "driver_id").agg(*agg_exprs), "pairs"
    )
    global_mean = pairs.agg(F.sum("minutes") / F.sum("deliveries")).first()[0] or 0.0

    def aggregate_members(key: str) -> DataFrame:
        sums = pairs.groupBy(key).agg(
            F.sum("deliveries").alias("deliveries"), F.sum("minutes").alias("minutes")
        )
        count = col("deliveries")
        return sums.withColumns(
            {"weight": count + penalty, "excess": col("minutes") - count * global_mean}
        )

    edges = _RestaurantDriverEdges(pairs)

    def compute_residuals(key: str, partners: DataFrame) -> DataFrame:
        """Return members with ``residual``: their excess minutes minus the delivery-weighted sum of partner ``value``."""
        partner_totals = edges.partner_sums(partners, key).select(key, "total")
        return (
            aggregate_members(key)
            .join(partner_totals, key)
            .withColumn("residual", expr("excess - total"))
            .drop("total")
        )

    initial_driver_effects = aggregate_members("driver_id").selectExpr(
        "driver_id", "excess / weight AS value"
    )
    restaurants = _solve_restaurant_effects(
        edges,
        compute_residuals("restaurant_id", initial_driver_effects),
        penalty,
        tolerance_minutes,
    )
    drivers = compute_residuals(
        "driver_id", restaurants.selectExpr("restaurant_id", "effect AS value")
    )
    drivers = drivers.withColumn("effect", expr("residual / weight"))

    def format_effects(member_type: str, effects: DataFrame) -> DataFrame:
        return effects.select(
            lit(member_type).alias("member_type"),
            col(f"{member_type}_id").alias("member_id"),
            "deliveries",
            expr("minutes / deliveries AS mean_minutes"),
            (col("effect") + global_mean).alias("adjusted_minutes"),
        )

    return union_by_name(
        format_effects("restaurant", restaurants), format_effects("driver", drivers)
    )


class _RestaurantDriverEdges:
    """Delivery counts per restaurant-driver pair, and whether each side is small enough to broadcast."""

    def __init__(self, pairs: DataFrame):
        self._pairs = pairs
        self._fits = {
            key: fits_broadcast(pairs.groupBy(key).count())
            for key in ("restaurant_id", "driver_id")
        }

    def partner_sums(self, values: DataFrame, key: str) -> DataFrame:
        """Return the delivery count and delivery-weighted ``total`` of partner ``value`` for each ``key``."""
        (partner_key,) = self._fits.keys() - {key}
        return (
            lookup_join(
                self._pairs,
                values,
                [partner_key],
                spread_by=[key],
                how="inner",
                fits=self._fits[partner_key],
            )
            .groupBy(key)
            .agg(
                F.sum("deliveries").alias("deliveries"),
                expr("sum(deliveries * value) AS total"),
            )
        )


def _solve_restaurant_effects(
    edges: _RestaurantDriverEdges,
    restaurants: DataFrame,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Solve for each restaurant's ``effect``. The input ``residual`` is the right-hand side of the system."""
    state = restaurants.withColumns(
        {"effect": lit(0.0), "direction": expr("residual / weight")}
    )
    for _ in range(MAX_ITERATIONS):
        state = materialize(
            _with_matrix_vector_product(edges, state, penalty), "effects"
        )
        max_residual, residual_norm_sq, curvature, cross_term, matvec_norm_sq = (
            state.selectExpr(
                "zeroifnull(max(abs(residual)))",
                "sum(residual * residual / weight)",
                "sum(direction * image)",
                "sum(residual * image / weight)",
                "sum(image * image / weight)",
            ).first()
        )
        # The matrix is diagonally dominant by at least the penalty, so max_residual / penalty bounds the error.
        if max_residual / penalty <= tolerance:
            return state
        alpha = residual_norm_sq / curvature
        beta = (
            residual_norm_sq - 2 * alpha * cross_term + alpha**2 * matvec_norm_sq
        ) / residual_norm_sq
        residual = col("residual") - col("image") * alpha
        state = state.withColumns(
            {
                "effect": col("effect") + col("direction") * alpha,
                "direction": residual / col("weight") + col("direction") * beta,
                "residual": residual,
            }
        ).drop("image")
    raise RuntimeError(f"the effects did not converge in {MAX_ITERATIONS} steps")


def _with_matrix_vector_product(
    edges: _RestaurantDriverEdges, state: DataFrame, penalty: float
) -> DataFrame:
    """Add ``image``, the system matrix times the search direction, by aggregating per driver, then per restaurant."""
    driver_totals = edges.partner_sums(
        state.selectExpr("restaurant_id", "direction AS value"), "driver_id"
    )
    driver_values = driver_totals.select(
        "driver_id", (col("total") / (col("deliveries") + penalty)).alias("value")
    )
    restaurant_totals = edges.partner_sums(driver_values, "restaurant_id").select(
        "restaurant_id", "total"
    )
    return (
        state.join(restaurant_totals, "restaurant_id")
        .withColumn("image", expr("weight * direction - total"))
        .drop("total")
    )
