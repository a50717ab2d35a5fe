"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.joins import LookupTable, join_lookups
from cardsieve.sources.workspace import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` in a two-column edge list to its ``component_id``, the minimum reachable node ID.

    Neighbours are aggregated map-side before the shuffle, so high-degree nodes do not cause skew. The edge count never
    grows, and even a path graph converges in a logarithmic number of iterations.
    """
    ordered_df = pairs_df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    edges_df = checkpoint(ordered_df.filter("node > other").distinct())
    while True:
        reversed_edges_df = edges_df.selectExpr("other AS node", "node AS other")
        edges_by_node = edges_df.union(reversed_edges_df).groupBy("node")
        neighbour_bounds_df = edges_by_node.agg(
            F.min("other").alias("low"), F.max("other").alias("high")
        )
        neighbours = LookupTable.measured(neighbour_bounds_df, ["node"])

        # Converged: every component is a star once each node with a smaller neighbour has no other neighbours.
        if neighbours.table.filter("low < node AND low < high").isEmpty():
            return neighbours.table.selectExpr(
                "node", "least(node, low) AS component_id"
            )

        joined_df = join_lookups(reversed_edges_df, neighbours, spread_by="other")
        edges_df = checkpoint(
            _small_star(
                joined_df.selectExpr("other AS node", "least(node, low) AS other")
            )
        )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = LookupTable.measured(
        edges_df.groupBy("node").agg(F.min("other").alias("low")), ["node"]
    )
    joined_df = join_lookups(edges_df, min_neighbours, spread_by="other")
    return joined_df.selectExpr(
        "if(other = low, node, other) AS node", "low AS other"
    ).distinct()
