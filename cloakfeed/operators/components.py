"""Distributed connected components for large, skewed graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakfeed.operators.skew import with_group_stats
from cloakfeed.session import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Rewrite edges ``high > low`` until every node links directly to the minimum node of its component.

    Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and the number of iterations is logarithmic in
    the path length.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbours = with_group_stats(
        _symmetrize_edges(edges), ["node"], ["other"], F.min("other").alias("least")
    )
    larger_neighbours = neighbours.filter(F.col("other") > F.col("node"))
    return larger_neighbours.select(
        F.col("other").alias("high"), F.least("node", "least").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    neighbours = with_group_stats(edges, ["high"], ["low"], F.min("low").alias("least"))
    relinked_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return neighbours.select(
        relinked_node.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    has_smaller_neighbour = F.bool_or(F.col("other") < F.col("node")).alias("points")
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("edges"), has_smaller_neighbour)
    )
    return nodes.filter(F.col("points") & (F.col("edges") > 1)).isEmpty()
