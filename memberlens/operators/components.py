"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.sources.workspace import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``edges`` (``a``, ``b``).

    Nodes are numbers or texts; ``component`` is the smallest node reachable, texts by
    code point. Each pass merges every node
    into whichever of its neighbours, or itself, comes first in an order drawn
    anew for that pass, and keeps the edges between what remains. That takes
    about as many passes as the logarithm of the longest chain. Where nodes end up
    is then looked up from the last pass back to the first, so that each pass
    reads only the nodes that were left in it. Nothing but the question whether
    edges remain reaches the driver.
    """
    edges = store(edges.select("a", "b").where("a <> b").distinct(), "edges")
    merged = []
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.union(edges.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b", F.lit(turn)).alias("order"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a", F.lit(turn)).alias("order"), F.col("a").alias("node"))
        into = both.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("node"), F.least("first", own)["node"].alias("into"))
        into = store(into, "merged")
        merged.append(into)
        half = edges.join(into, edges["a"] == into["node"]).select(F.col("into").alias("a"), "b")
        moved = half.join(into, half["b"] == into["node"]).select("a", F.col("into").alias("b"))
        ordered = moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        edges = store(ordered.distinct(), "edges")
    if not merged:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merged.pop()
    for into in reversed(merged):
        later = found.select(F.col("node").alias("into"), F.col("into").alias("root"))
        found = into.join(later, "into", "left").select("node", F.coalesce("root", "into").alias("into"))
    found = store(found, "roots")
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(smallest, "into").select("node", "component")
