"""Connected components of a large graph, by alternating star contractions.

Each round links the neighbours of a node to the smallest of them, first the
larger neighbours and then the smaller ones, until every component is one star
around its smallest node.  Edges stay distributed; every round is written to
the checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import shared_dir


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    return down.join(least, "a").select("b", "root").union(least.select("a", "root")).toDF("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; a component's name is its smallest node.

    ``edges`` has two columns of one orderable type.  Edges from a node to
    itself and edges with a null end are ignored; repeated edges count once.
    """
    shared_dir(edges.sparkSession)
    edges = edges.toDF("a", "b").where("a != b").distinct().checkpoint()
    state = None
    while True:
        edges = small_star(large_star(edges)).where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.toDF("node", "component")
    return stars.union(stars.select("component", "component").distinct())
