"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
count never grows, and a path of any length converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from stagewise.operators.skew import lookup_join
from stagewise.sources.scratch import stash


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, identified by the component's minimum node.

    The minimum node itself is omitted from the result, as are isolated nodes.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    oriented_edges = stash(oriented_edges.filter("high <> low").distinct())
    while not _has_converged(oriented_edges):
        oriented_edges = stash(_small_star(stash(_large_star(oriented_edges))))
    return oriented_edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    min_neighbors = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbors, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_edges = lookup_join(edges, min_neighbors, "high").selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )
    return new_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()
