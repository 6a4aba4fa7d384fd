"""Grouping of near duplicates by the connected components of their similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from tiffin.operators.components import with_components
from tiffin.operators.joins import lookup_join
from tiffin.sources.scratch import materialize


def find_connected_components(edges: DataFrame, id_column: str) -> DataFrame:
    """Label each endpoint (``a`` or ``b``) of the materialized edges with its component's minimum id as ``component_id``."""
    nodes = with_components(
        edges.select(explode(array("a", "b")).alias("node")).distinct(), edges
    )
    min_ids = materialize(
        nodes.groupBy("component").agg(F.min("node").alias("component_id")), "smallest"
    )
    labeled_nodes = lookup_join(nodes, min_ids, ["component"], ["node"])
    return materialize(
        labeled_nodes.select(col("node").alias(id_column), "component_id"), "groups"
    )


def with_duplicate_groups(
    df: DataFrame, groups: DataFrame, id_column: str
) -> DataFrame:
    """Join the columns of ``groups`` and flag each group's minimum id as ``kept``. An id with no edges is its own group."""
    joined = lookup_join(df, groups, [id_column], df.columns)
    joined = joined.withColumn("component_id", coalesce("component_id", id_column))
    return joined.withColumn("kept", col(id_column).eqNullSafe(col("component_id")))
