"""Delivery zones: per-restaurant k-means on order addresses, run for all restaurants at once.

To initialise the centroids, a task clusters a bounded number of points per restaurant: the mean address of each
grid cell. Lloyd iterations over all addresses, implemented as joins and aggregations, then run until convergence.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    avg,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    isnull,
    sort_array,
    when,
)

from tiffin.domain import CREATED, status_is
from tiffin.functions.geo import is_valid_position
from tiffin.operators.frames import union_by_name
from tiffin.operators.joins import lookup_join
from tiffin.sources.scratch import materialize

GRID_SIDE = 256
MAX_ITERATIONS = 200


def zoned_orders(
    silver: DataFrame, num_zones: int = 3, tolerance_degrees: float = 4e-4
) -> DataFrame:
    """Return each new order with its zone number and centroid, using Euclidean distance in degrees.

    Each order is assigned to the nearest centroid, and each centroid is within the tolerance of the mean
    of its orders. A restaurant has fewer than ``num_zones`` zones only if it has fewer distinct addresses.
    """
    created_df = silver.filter(
        status_is(CREATED) & isnotnull("restaurant_id") & is_valid_position()
    )
    orders = created_df.select("order_id", "restaurant_id", "lat", "lng")

    converged_dfs = []
    pending_df = materialize(_init_centroids(orders, num_zones), "centres")
    pending_orders = orders
    for iteration in range(MAX_ITERATIONS):
        updated_df = materialize(
            _lloyd_step(pending_orders, pending_df, num_zones, tolerance_degrees),
            "centres",
        )
        converged_dfs.append(updated_df.filter("settled").drop("settled"))
        pending_df = updated_df.filter("NOT settled").drop("settled")
        if pending_df.isEmpty():
            return _assign_to_nearest_centroid(
                orders, union_by_name(*converged_dfs)
            ).selectExpr(
                *orders.columns,
                "zone_no",
                "centre.lat AS zone_lat",
                "centre.lng AS zone_lng",
            )
        if iteration == 0:
            pending_orders = materialize(
                orders.join(pending_df, "restaurant_id", "left_semi"), "addresses"
            )
    raise RuntimeError(f"the zones did not settle in {MAX_ITERATIONS} steps")


def _init_centroids(orders: DataFrame, num_zones: int) -> DataFrame:
    """Compute each restaurant's sorted initial ``centres`` by weighted k-means on its grid cell means."""

    def grid_index(axis: str) -> Column:
        return expr(
            f"floor(try_divide({axis} - low.{axis}, high.{axis} - low.{axis}) * {GRID_SIDE})"
        )

    def cluster_cells(cells: pa.Table) -> pa.Table:
        lat, lng, counts = (cells[name].to_numpy() for name in ("lat", "lng", "orders"))
        sort_indices = np.lexsort([lng, lat])
        points = np.column_stack([lat, lng])[sort_indices]
        weights = counts[sort_indices]

        def squared_distances(centres: np.ndarray) -> np.ndarray:
            return ((points[:, None] - centres) ** 2).sum(axis=2)

        # Seed with the highest-weight point, then repeatedly add the one with the largest weighted squared distance.
        centres = points[[weights.argmax()]]
        while len(centres) < min(num_zones, len(points)):
            centres = np.vstack(
                [
                    centres,
                    points[(weights * squared_distances(centres).min(axis=1)).argmax()],
                ]
            )
        for _ in range(MAX_ITERATIONS):
            labels = squared_distances(centres).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centres, previous_centres = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True),
                centres,
            )
            if np.array_equal(centres, previous_centres):
                break
        centre_structs = [
            {"lat": lat, "lng": lng} for lat, lng in sorted(centres.tolist())
        ]
        return pa.table(
            {"restaurant_id": cells["restaurant_id"][:1], "centres": [centre_structs]}
        )

    bounds_df = orders.groupBy("restaurant_id").agg(
        expr("struct(min(lat) AS lat, min(lng) AS lng) AS low"),
        expr("struct(max(lat) AS lat, max(lng) AS lng) AS high"),
    )
    joined_df = lookup_join(
        orders,
        materialize(bounds_df, "boxes"),
        ["restaurant_id"],
        spread_by=["order_id"],
    )
    grid_df = joined_df.groupBy(
        "restaurant_id",
        grid_index("lat").alias("row"),
        grid_index("lng").alias("column"),
    ).agg(avg("lat").alias("lat"), avg("lng").alias("lng"), count("*").alias("orders"))
    schema = "restaurant_id string, centres array<struct<lat: double, lng: double>>"
    return (
        grid_df.drop("row", "column")
        .groupBy("restaurant_id")
        .applyInArrow(cluster_cells, schema)
    )


def _assign_to_nearest_centroid(orders: DataFrame, centres: DataFrame) -> DataFrame:
    """Return the orders of the restaurants in ``centres``, each with its nearest centroid and the distance to it."""
    joined_df = lookup_join(
        orders, centres, ["restaurant_id"], spread_by=["order_id"]
    ).filter(isnotnull("centres"))
    nearest_expr = """array_min(transform(centres, (centre, place) ->
        struct(hypot(lat - centre.lat, lng - centre.lng) AS distance, place + 1 AS zone_no, centre AS centre)))"""
    return joined_df.selectExpr(*orders.columns, f"inline(array({nearest_expr}))")


def _lloyd_step(
    orders: DataFrame, centres: DataFrame, num_zones: int, tolerance: float
) -> DataFrame:
    """Move each restaurant's centroids to their cluster means, unless they have converged (``settled``).

    A restaurant with too few zones gets a new centroid at the farthest address of a zone that can be split.
    """
    cluster_stats = (
        _assign_to_nearest_centroid(orders, centres)
        .groupBy("restaurant_id", "centre")
        .agg(
            expr("struct(avg(lat) AS lat, avg(lng) AS lng) AS mean"),
            expr("min(lat) < max(lat) OR min(lng) < max(lng) AS divisible"),
            expr("max(struct(distance, struct(lat, lng) AS address)) AS farthest"),
        )
    )
    restaurants = cluster_stats.groupBy("restaurant_id").agg(
        collect_list("centre").alias("old"),
        collect_list("mean").alias("means"),
        expr("max(hypot(mean.lat - centre.lat, mean.lng - centre.lng)) AS shift"),
        expr(
            f"if(count(*) < {num_zones}, max(if(divisible, farthest, NULL)).address, NULL) AS extra"
        ),
    )
    converged = (col("shift") <= tolerance) & isnull("extra")
    next_centres = when(converged, col("old")).otherwise(
        array_compact(array_append("means", col("extra")))
    )
    return restaurants.select(
        "restaurant_id",
        sort_array(next_centres).alias("centres"),
        converged.alias("settled"),
    )
