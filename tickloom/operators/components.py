"""Connected components of an edge list, with skew joins for high-degree nodes and each iteration materialized."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.skew import skew_join
from tickloom.sources.scratch import ScratchDir


def find_component_roots(raw_edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``raw_edges`` has two node columns. Edges are undirected and may contain duplicates.
    """
    endpoints = F.greatest(*raw_edges.columns).alias("node"), F.least(
        *raw_edges.columns
    ).alias("parent")
    edges = scratch.materialize(
        raw_edges.select(*endpoints).filter("node != parent").distinct()
    )
    return contract_to_stars(edges, scratch).withColumnRenamed("parent", "root")


def contract_to_stars(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Rewire edges from a ``node`` to a smaller ``parent`` until each points to its component's minimum node.

    Implements the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in a few iterations even on long chains.
    """
    node, parent = F.col("node"), F.col("parent")

    def with_min_neighbour(df: DataFrame) -> DataFrame:
        min_neighbours = df.groupBy("node").agg(
            F.least(node, F.min(parent)).alias("smallest")
        )
        return skew_join(df, min_neighbours, ["node"], "parent")

    def add_reverse_edges(df: DataFrame) -> DataFrame:
        return df.unionByName(df.select(parent.alias("node"), node.alias("parent")))

    def has_converged(df: DataFrame) -> bool:
        degrees = (
            add_reverse_edges(df)
            .groupBy(node)
            .agg(F.count("*").alias("ties"), F.min(parent).alias("parent"))
        )
        return degrees.filter((parent < node) & (F.col("ties") > 1)).isEmpty()

    while not has_converged(edges):
        large_star = with_min_neighbour(add_reverse_edges(edges)).filter(parent > node)
        large_star = scratch.materialize(
            large_star.select(parent.alias("node"), F.col("smallest").alias("parent"))
        )
        small_star = with_min_neighbour(large_star).select(
            F.explode(F.array(node, parent)).alias("node"),
            F.col("smallest").alias("parent"),
        )
        edges = scratch.materialize(small_star.filter(node != parent).distinct())
    return edges
