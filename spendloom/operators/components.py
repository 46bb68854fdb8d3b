"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never increases, and even long chains converge in a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators.joins import lookup_join
from spendloom.runtime import measure, scratch_table


def find_component_roots(raw_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    ``raw_edges_df`` must have two non-null columns. Root nodes have no row of their own in the output.
    """
    src, dst = raw_edges_df.columns
    edges_df = raw_edges_df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges_df = measure(edges_df.filter("high != low").distinct()).compact
    while not _is_star_forest(edges_df):
        edges_df = measure(
            _small_star(measure(_large_star(edges_df)).compact), scratch_table
        ).compact
    return edges_df.toDF("node", "root")


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrise_edges(edges_df)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), F.count("*").alias("degree"))
    )
    return nodes_df.filter("lowest < node AND degree > 1").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node = F.least(F.min("neighbour"), F.col("node")).alias("lowest")
    min_nodes_df = (
        _symmetrise_edges(edges_df)
        .groupBy("node")
        .agg(min_node)
        .withColumnRenamed("node", "low")
    )
    return (
        lookup_join(edges_df, min_nodes_df, ["low"])
        .selectExpr("high", "lowest AS low")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined_df = lookup_join(
        edges_df, edges_df.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
    )
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
