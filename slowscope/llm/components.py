"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowscope.llm.common import stored


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of every node to the least node around it.

    With ``larger_only``, each node looks at all its neighbours and moves the
    larger ones; otherwise it looks at smaller neighbours and moves those and
    itself. Alternating the two turns every component into a star.
    """
    arcs = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if larger_only:
        arcs = arcs.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = arcs.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
    moved = arcs.join(least, "node")
    moved = moved.where("near > node") if larger_only else moved.unionByName(least.select("node", F.col("node").alias("near"), "least"))
    return moved.where("near != least").select(F.col("near").alias("a"), F.col("least").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for all nodes of ``edges (a, b)``; a component is named by its least node.

    The number of rounds grows with the logarithm of the longest chain, and no
    round holds more rows than there are edges and nodes.
    """
    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = lambda e: e.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first()
    before, seen = None, mark(now)
    while seen != before:
        now = stored(_hook(_hook(now, True), False), "edges")
        before, seen = seen, mark(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
