"""Geospatial reports: ride times by distance, and demand hotspots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, floor, min_by, struct

from tiffin.domain import CREATED, DELIVERED, PICKED_UP, status_is
from tiffin.functions.geo import great_circle_km, is_valid_position
from tiffin.functions.times import elapsed, utc_hour
from tiffin.operators.components import with_components
from tiffin.operators.joins import lookup_join
from tiffin.operators.ordered import percentile_of_ranked, with_rank
from tiffin.plans.orders import pivot_by_order
from tiffin.sources.scratch import materialize

GRID_CELLS_PER_DEGREE = 100
# Offsets to four of a cell's eight neighbours. Edges are undirected, so symmetry covers the other four.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def ride_times(silver: DataFrame) -> DataFrame:
    """Compute pickup-to-delivery minutes and speed by 1 km distance bucket and UTC pickup hour."""
    geolocated_events = silver.filter(is_valid_position()).withColumn(
        "fix", struct("event_ts", "lat", "lng")
    )
    orders = pivot_by_order(
        geolocated_events, pickup=(PICKED_UP, "fix"), dropoff=(DELIVERED, "fix")
    )
    distance_km = great_circle_km(
        "pickup.lat", "pickup.lng", "dropoff.lat", "dropoff.lng"
    )
    rides = orders.filter("dropoff.event_ts > pickup.event_ts").select(
        floor(distance_km).cast("int").alias("distance_km"),
        utc_hour("pickup.event_ts").alias("hour_of_day"),
        elapsed("pickup.event_ts", "dropoff.event_ts").alias("minutes"),
        distance_km.alias("km"),
        "order_id",
    )
    group_keys = ["distance_km", "hour_of_day"]
    return (
        with_rank(rides, group_keys, ["minutes", "order_id"])
        .groupBy(*group_keys)
        .agg(
            count("*").alias("rides"),
            avg("minutes").alias("avg_minutes"),
            percentile_of_ranked("minutes", 90).alias("p90_minutes"),
            (F.sum("km") / (F.sum("minutes") / 60)).alias("speed_kmh"),
        )
    )


def hotspots(silver: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the grid cells with at least ``min_orders`` created orders, each assigned to a hotspot.

    A hotspot is a connected component of such cells that share a side or corner, identified by its minimum (y, x) cell.
    """

    def encode_cell_id(dy: int = 0, dx: int = 0) -> Column:
        """Encode the cell's coordinates, optionally offset, as a single bigint."""
        return (col("cell_y") + dy).cast("bigint") * 2**32 + col("cell_x") + dx

    created_events = silver.filter(status_is(CREATED) & is_valid_position())
    cell_counts = created_events.groupBy(
        floor(col("lat") * GRID_CELLS_PER_DEGREE).cast("int").alias("cell_y"),
        floor(col("lng") * GRID_CELLS_PER_DEGREE).cast("int").alias("cell_x"),
    ).agg(count("*").alias("cell_orders"))
    dense_cells = materialize(
        cell_counts.filter(col("cell_orders") >= min_orders).withColumn(
            "node", encode_cell_id()
        ),
        "busy",
    )

    neighbour_id = explode(
        array(*(encode_cell_id(*offset) for offset in _FORWARD_NEIGHBOURS))
    )
    neighbours = dense_cells.select(col("node").alias("a"), neighbour_id.alias("b"))
    edges = neighbours.join(dense_cells.selectExpr("node AS b"), "b", "left_semi")
    cells = with_components(dense_cells, edges)
    summaries = cells.groupBy("component").agg(
        F.min("cell_y").alias("hotspot_y"),
        min_by("cell_x", "node").alias("hotspot_x"),
        count("*").alias("hotspot_cells"),
        F.sum("cell_orders").alias("hotspot_orders"),
    )
    return lookup_join(
        cells, materialize(summaries, "hotspots"), ["component"], ["node"]
    ).drop("node", "component")
