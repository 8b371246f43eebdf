"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count, and converges in few iterations even for long chains.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetone.llm.runtime import join_groups


def connected_components(
    input_edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``node, component`` for each node linked to another in the two-column ``input_edges``.

    The component id is its smallest node. ``materialize`` persists each intermediate result.
    """
    pairs = input_edges.select(
        F.greatest(*input_edges.columns), F.least(*input_edges.columns)
    ).toDF("high", "low")
    while True:
        edges = materialize(pairs.filter(F.col("high") != F.col("low")).distinct())
        nodes = materialize(
            _min_neighbour_per_node(
                edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
            )
        )
        if nodes.filter(
            (F.col("lowest") < F.col("node")) & (F.col("members") > 1)
        ).isEmpty():
            return nodes.select("node", F.col("lowest").alias("component"))

        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star = join_groups(
            edges.toDF("high", "node"), nodes, "node", spread_by="high"
        )
        relinked = large_star.select(
            F.col("high").alias("node"), F.col("lowest").alias("low")
        ).distinct()
        # Small star: connect each node and its smaller neighbours to the smallest of them.
        small_star = join_groups(
            relinked, _min_neighbour_per_node(relinked), "node", spread_by="low"
        )
        new_high = F.when(F.col("low") == F.col("lowest"), F.col("node")).otherwise(
            F.col("low")
        )
        pairs = small_star.select(new_high.alias("high"), F.col("lowest").alias("low"))


def _min_neighbour_per_node(neighbours: DataFrame) -> DataFrame:
    min_neighbour = F.min("low").alias("lowest")
    degree = F.count("*").alias("members")
    return neighbours.groupBy("node").agg(min_neighbour, degree)
