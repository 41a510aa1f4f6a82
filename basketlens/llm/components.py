"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.plans.materialize import reliable


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One half-step: tie neighbours to the smallest node around each node.

    The large star moves the larger neighbours of a node, the small star the
    smaller ones and the node itself. The minimum is a map-side combined
    aggregate, and the join back is one that Spark can split, so a node may
    have any number of neighbours.
    """
    if large:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        others = edges.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = others.unionByName(least.select("a", F.col("m").alias("b")))
    return moved.distinct()


def _is_flat(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node, or only edges to larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 OR up = 1 AND down = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) from edges (a, b); a component is named by its smallest node.

    Alternates the two stars until every node hangs on the smallest node of its
    component. Each round is stored in the shared folder, which cuts the lineage.
    Only nodes that have an edge to another node appear.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = reliable(edges.where("a != b").select(larger.alias("a"), smaller.alias("b")).distinct())
    while not _is_flat(edges):
        edges = reliable(_star(_star(edges, large=True), large=False))
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
