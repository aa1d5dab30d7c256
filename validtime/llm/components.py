"""Connected components of a large graph, by alternating star contraction.

Each round hangs the larger neighbours of every node on its smallest
neighbour, then does the same with the smaller ones.  The edges end as stars
around the smallest node of each component after a number of rounds that
grows with the logarithm of the component's size.  Every round is two
aggregations and two equi-joins; neither edges nor components reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from validtime.llm.frames import stage


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours (all, or only smaller ones) of each node on the smallest of them.

    ``edges`` holds each link once, as ``a`` > ``b``.
    """
    around = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        around = around.union(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    smallest = around.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    hung = around.join(smallest, "node")
    if larger:
        pairs = hung.filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        pairs = (hung.filter("other > least").select(F.col("other").alias("a"), F.col("least").alias("b"))
                     .union(smallest.select(F.col("node").alias("a"), F.col("least").alias("b"))))
    return pairs.filter("a > b").distinct()


def _mark(edges: DataFrame) -> tuple:
    """Number of edges and an order-free hash of them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_of(edges: DataFrame) -> DataFrame:
    """For each linked node its component's smallest node: ``(node, component)``.

    ``edges`` has two long columns ``a`` and ``b``.  Self links, repeated
    links and either direction are fine; links with a null end are ignored.
    Nodes that are their component's smallest are not listed.
    """
    edges = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .filter("a > b").distinct(), "links")
    mark = _mark(edges)
    while mark[0]:
        edges = stage(_hang(_hang(edges, larger=True), larger=False), "links")
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
