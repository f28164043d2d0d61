"""Connected components of an undirected graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.session import checkpoint_root


def _roots(parent: DataFrame) -> DataFrame:
    """Follow ``(a, p)`` pointers to their ends; each step doubles the distance covered."""
    while True:
        after = parent.select(F.col("a").alias("p"), F.col("p").alias("q"))
        jumped = parent.join(after, "p").select("a", F.col("q").alias("p"), (F.col("p") != F.col("q")).alias("moved")).checkpoint()
        parent = jumped.select("a", "p")
        if jumped.where("moved").isEmpty():
            return parent


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex that has an edge with the least vertex id of its component.

    In each round every vertex points to its least neighbour if that is smaller, pointers are followed to
    their ends, and the graph shrinks to the vertices that are left with edges between them. At least every second
    vertex of a component disappears in a round, so a chain of any length and order ends after a number of rounds
    that grows with its logarithm. Each round is checkpointed to the shared folder, which keeps the plan short and
    survives lost executors. Returns ``(vertex, component)``.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    links = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = links.select(F.col("a").alias("v"), F.col("a").alias("label")).distinct()
    links = links.where("a != b")
    while not links.isEmpty():
        root = _roots(links.groupBy("a").agg(F.min("b").alias("p")).select("a", F.least("a", "p").alias("p")).checkpoint())
        labels = (labels.join(root, labels["label"] == root["a"], "left")
                  .select("v", F.coalesce("p", "label").alias("label")).checkpoint())
        ends = root.select(F.col("a").alias("b"), F.col("p").alias("q"))
        links = (links.join(root, "a").join(ends, "b").select(F.col("p").alias("a"), F.col("q").alias("b"))
                 .where("a != b").distinct().checkpoint())
    return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))
