"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of steps grows logarithmically with component size, and no step increases the edge
count. Skew from high-degree nodes is handled with partial aggregation and salted joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from bazaarlens.operators.joins import join_dimension
from bazaarlens.runtime.scratch import Materializer


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("smallest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node_expr = "if(component = smallest, node, component) AS node"
    joined_df = join_dimension(edges, _min_neighbours(edges), "node", "inner")
    return joined_df.selectExpr(node_expr, "smallest AS component").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("node", "component")
    joined_df = join_dimension(edges, min_neighbours_df, "component")
    return joined_df.selectExpr(
        "node", "coalesce(smallest, component) AS component"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, is_larger)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("bool_or(is_larger) AND count(*) > 1 AS is_inner")
    )
    return nodes_df.filter("is_inner").count() == 0


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest id it is connected to.

    The smallest node of each component is omitted. ``edges`` has two id columns, in either order.
    """
    id_cols = edges.columns
    oriented_df = edges.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("component")
    )
    edges = materializer(oriented_df.filter("node > component").distinct())
    while not _is_star_forest(edges):
        edges = materializer(_large_star(materializer(_small_star(edges))))
    return edges
