"""Connected components using alternating large-star and small-star contractions (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfrank.operators.joins import skew_join
from shelfrank.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest node in its component.

    ``edges`` holds the endpoints of each edge, in either order, as ``node`` and ``root``. Neighbours are only
    aggregated and joined, never collected, so high-degree nodes are safe. Each iteration is materialized to the
    shared scratch directory.
    """
    edges = materialize(_orient_edges(edges).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.selectExpr("root AS node", "node AS root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("root").alias("lowest"))
    )
    return degrees.filter("lowest < node AND degree > 1").count() == 0


def _join_min_neighbour(edges: DataFrame, neighbours: DataFrame, how: str) -> DataFrame:
    return skew_join(
        neighbours,
        edges.groupBy("node").agg(F.min("root").alias("lowest")),
        "node",
        how,
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    reversed_edges = edges.selectExpr("root AS node", "node AS larger")
    return _join_min_neighbour(edges, reversed_edges, "left").selectExpr(
        "larger AS node", "coalesce(lowest, node) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    return _join_min_neighbour(edges, edges, "inner").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
