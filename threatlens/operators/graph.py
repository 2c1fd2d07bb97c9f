"""Connected components over a table of links, without holding the graph in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.operators.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (``a``, ``b``: numbers or texts) the smallest node it is connected with.

    Returns ``node`` and ``component``.  Each round points every node's larger
    neighbours, then its smaller ones, at the smallest neighbour, which halves
    long chains; all rounds are joins and combinable minima.  Links with a null
    end and links from a node to itself are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges)
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        edges = materialize(_point_smaller(_point_larger(edges)))


def _point_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _point_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
