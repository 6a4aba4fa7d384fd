"""Nearby driver supply at order creation time.

Orders and driver observations are joined on a spatiotemporal grid, so only neighbours are compared.
Each grid cell is a cube in ECEF coordinates over one time slot. Cells are large where orders are
sparse, so an observation is replicated to few of them. A dense cell is split into subcells one search
radius wide and half a time slot long, so the replication of each observation is bounded regardless
of order density.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    nvl2,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from tiffin.domain import CREATED, DELIVERY_SEQUENCE, status_is
from tiffin.functions.geo import (
    chord_to_arc_km,
    arc_to_chord_km,
    to_ecef_km,
    is_valid_position,
)
from tiffin.functions.times import period_number, shift_timestamp
from tiffin.operators.frames import union_by_name
from tiffin.operators.joins import lookup_join
from tiffin.sources.scratch import materialize

RADII_PER_SIDE = 6
SUBSLOTS_PER_SLOT = 2
# A cell with more orders than this is split into subcells.
CROWDED_ORDERS = 64
# A subcell with more orders than this (e.g. one very busy address) is salted to spread it across tasks.
ORDERS_PER_SHARE = 512

_AXES = ("x", "y", "z")
_CELL_COLUMNS = [f"cell_{axis}" for axis in (*_AXES, "t")]
_SUBCELL_COLUMNS = [f"part_{axis}" for axis in (*_AXES, "t")]
_SALTED_JOIN_KEYS = [*_CELL_COLUMNS, *_SUBCELL_COLUMNS, "share"]


def drivers_near_orders(
    silver: DataFrame,
    radius_km: float = 2.0,
    look_back: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return each new order's count of distinct drivers recently seen nearby and the nearest one's distance.

    Both values are null for an order without valid coordinates. Each order has a single grid key, and
    every observation in range is replicated to that key. The result is therefore exact, and matches are
    aggregated within the join's partitions, so joined pairs are never shuffled.
    """
    orders, stays = assign_grid_cells(silver, radius_km, look_back)
    unlocated_orders = silver.filter(
        status_is(CREATED) & ~is_valid_position().eqNullSafe(True)
    ).select("order_id", "event_ts")
    return union_by_name(
        _count_nearby_drivers(orders, stays, radius_km, look_back), unlocated_orders
    )


def assign_grid_cells(
    silver: DataFrame, radius_km: float, look_back: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Assign each order one salted grid key, and replicate each driver stay to every key in range."""
    subcells_per_cell = dict(
        zip(_CELL_COLUMNS, [RADII_PER_SIDE] * 3 + [SUBSLOTS_PER_SLOT])
    )
    created_orders = silver.filter(status_is(CREATED) & is_valid_position())
    stays = _aggregate_driver_stays(silver, look_back)
    ecef_orders = created_orders.select(
        "order_id", "event_ts", "lat", "lng"
    ).withColumns(to_ecef_km("lat", "lng"))
    orders = ecef_orders.drop("lat", "lng").withColumns(
        {f"part_{axis}": floor(col(axis) / radius_km) for axis in _AXES}
        | {"part_t": period_number("event_ts", look_back / SUBSLOTS_PER_SLOT)}
    )
    orders = orders.withColumns(
        {
            cell: floor(col(subcell) / subcells_per_cell[cell])
            for cell, subcell in zip(_CELL_COLUMNS, _SUBCELL_COLUMNS)
        }
    )

    num_salts = ceil(col("count") / ORDERS_PER_SHARE).alias("shares")
    cells = (
        orders.groupBy(*_CELL_COLUMNS, *_SUBCELL_COLUMNS)
        .count()
        .groupBy(*_CELL_COLUMNS)
    )
    cells = cells.agg(
        F.sum("count").alias("orders"),
        collect_list(struct(*_SUBCELL_COLUMNS, num_salts)).alias("parts"),
    )
    dense_cells = materialize(
        cells.filter(col("orders") > CROWDED_ORDERS).drop("orders"), "crowded"
    )
    # Treat an unsplit cell as a single subcell with one salt bucket.
    unsplit_defaults = dict.fromkeys(_SUBCELL_COLUMNS, 0) | {"shares": 1}

    keyed_orders = lookup_join(
        orders, dense_cells.select(inline("parts")), _SUBCELL_COLUMNS, ["order_id"]
    )
    keyed_orders = keyed_orders.withColumns(
        {
            name: nvl2("shares", name, lit(value))
            for name, value in unsplit_defaults.items()
        }
    )

    for axis in _AXES:
        min_cell, max_cell = (
            floor((floor(col(f"seen_{axis}") / radius_km) + step) / RADII_PER_SIDE)
            for step in (-1, 1)
        )
        stays = stays.withColumn(f"cell_{axis}", explode(sequence(min_cell, max_cell)))
    stay_slot = floor(col("seen_part") / SUBSLOTS_PER_SLOT)
    stays = lookup_join(
        stays.withColumn("cell_t", explode(array(stay_slot, stay_slot + 1))),
        dense_cells,
        _CELL_COLUMNS,
        ["stay"],
    )

    def is_in_range(subcell: Column) -> Column:
        offsets = (
            F.abs(col(f"seen_{axis}") / radius_km - subcell[f"part_{axis}"] - 0.5)
            for axis in _AXES
        )
        within_radius = (
            sum(greatest(offset - 0.5, lit(0)) ** 2 for offset in offsets) <= 1
        )
        return (subcell["part_t"] - col("seen_part")).between(
            0, SUBSLOTS_PER_SLOT
        ) & within_radius

    default_subcells = array(
        struct(
            *(
                lit(value).cast("bigint").alias(name)
                for name, value in unsplit_defaults.items()
            )
        )
    )
    keyed_stays = stays.select(
        "*", inline(coalesce(F.filter("parts", is_in_range), default_subcells))
    ).drop("parts", "stay")
    return (
        keyed_orders.withColumn("share", pmod(xxhash64("order_id"), "shares")).drop(
            "shares"
        ),
        keyed_stays.withColumn("share", explode(expr("sequence(0, shares - 1)"))).drop(
            "shares"
        ),
    )


def _aggregate_driver_stays(silver: DataFrame, look_back: timedelta) -> DataFrame:
    """Return the first and last event time per driver, position and subslot; ``stay`` is the row's hash.

    A subslot is shorter than the lookback window, so any window that overlaps it covers its start or end.
    Intermediate observations therefore cannot affect the result.
    """
    observations = silver.filter(
        status_is(*DELIVERY_SEQUENCE[1:]) & isnotnull("driver_id") & is_valid_position()
    )
    subslot = period_number("event_ts", look_back / SUBSLOTS_PER_SLOT).alias(
        "seen_part"
    )
    stays = observations.groupBy("driver_id", "lat", "lng", subslot).agg(
        F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen")
    )
    ecef_columns = {f"seen_{axis}": km for axis, km in to_ecef_km("lat", "lng").items()}
    return stays.withColumns({"stay": xxhash64(*stays.columns), **ecef_columns}).drop(
        "lat", "lng"
    )


def _count_nearby_drivers(
    orders: DataFrame, stays: DataFrame, radius_km: float, look_back: timedelta
) -> DataFrame:
    """Join on the salted grid key, and return each order's nearby driver count and minimum distance."""
    key_renames = {name: f"seen_{name}" for name in _SALTED_JOIN_KEYS}
    key_conditions = [
        col(order_key) == col(stay_key) for order_key, stay_key in key_renames.items()
    ]
    is_recent = (col("first_seen") < col("event_ts")) & (
        col("last_seen") >= shift_timestamp("event_ts", -look_back)
    )
    # Chord length is monotonic in arc length, so candidates can be compared without trigonometry.
    squared_chord = expr(
        " + ".join(f"({axis} - seen_{axis}) * ({axis} - seen_{axis})" for axis in _AXES)
    )
    within_radius = squared_chord <= arc_to_chord_km(radius_km) ** 2
    # Force a sort-merge join: Spark's size estimate ignores stay replication and could trigger a broadcast.
    candidates = stays.withColumnsRenamed(key_renames).hint("merge")
    matches_by_order = orders.join(
        candidates, [*key_conditions, is_recent, within_radius], "left"
    ).groupBy(*_SALTED_JOIN_KEYS, "order_id", "event_ts")
    return matches_by_order.agg(
        count_distinct("driver_id").alias("nearby_drivers"),
        chord_to_arc_km(sqrt(F.min(squared_chord))).alias("nearest_km"),
    ).drop(*_SALTED_JOIN_KEYS)
