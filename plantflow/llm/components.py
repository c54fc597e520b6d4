"""Connected components of a graph of any size, by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the edge count, and the number of iterations grows with the logarithm of the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.operators.joins import lookup_join
from plantflow.storage.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Roots get no row of their own. Each iteration is materialized in shared scratch space. To handle
    skew, high-degree nodes only go through partial aggregations and salted joins.
    """
    endpoint_cols = edge_list.columns
    oriented_edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = materialize(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined_df.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined_df.select(
        node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_larger)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or("is_larger").alias("is_leaf")
    )
    return degrees.filter("is_leaf AND links > 1").count() == 0
