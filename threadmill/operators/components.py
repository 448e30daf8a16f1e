"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter. A node's
minimum neighbour is computed by aggregation, so no task collects all neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.scaling import join_lookup
from threadmill.sources.folders import materialize


def _min_neighbours(edges: DataFrame, key_column: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_column)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the higher endpoint of every edge to the minimum neighbour of its lower endpoint."""
    joined = join_lookup(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(least, low) as low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its lower neighbours to the minimum node among them."""
    joined = join_lookup(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) as high", "least as low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array((high as node, true as leaf), (low as node, false as leaf)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(leaf) and count(*) > 1 as unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node of its component.

    No rows are returned for the roots themselves.
    """
    ordered = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) as high", "least(a, b) as low")
    )
    edges = materialize(ordered.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")
