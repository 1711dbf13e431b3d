"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycolens.session import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest node around it.

    ``larger`` ties those above the node (every node sees all its neighbours),
    else the node itself and those below it.
    """
    seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = seen.groupBy("a").agg(F.min("b").alias("least"))
    tied = seen.join(least, "a").withColumn("least", F.least("least", "a"))
    if larger:
        out = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return out.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node can reach, for the edges ``a, b``.

    Alternates two kinds of stars until every component is one star around its
    smallest node, which takes about as many steps as the logarithm of the number
    of nodes. Every step is stored in the shared checkpoint folder. Returns
    ``node, root`` for all nodes but the roots; loops and repeated edges are fine.
    """
    state = (F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"))
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct(), "component-edges")
    before = edges.agg(*state).first()
    while before["n"]:
        edges = materialize(_star(_star(edges, True), False), "component-edges")
        now = edges.agg(*state).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
