"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node in columns ``a`` and ``b``: label is the smallest node reachable.

    Alternates two steps that hang nodes onto smaller ones until each component
    is a star around its smallest node. The number of rounds grows with the
    logarithm of the graph, also for long chains, and nothing stops it early.
    Both steps are an aggregate and a join, so a node with very many neighbours
    is combined before the shuffle. Edges with a null end are ignored; a self
    loop keeps its node in the result.
    """
    shared_root(edges.sparkSession)  # names the folder that checkpoint() writes to
    known = edges.select("a", "b").where("a is not null and b is not null").checkpoint()
    links = known.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = _hang_smaller(_hang_larger(links)).checkpoint()
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    nodes = known.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(links, nodes["node"] == links["a"], "left") \
        .select("node", F.coalesce("b", "node").alias("label"))


def _hang_larger(links: DataFrame) -> DataFrame:
    """Every neighbour larger than a node moves to the smallest node that the two can see."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours all move to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
