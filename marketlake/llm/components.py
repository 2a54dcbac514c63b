"""Connected components of a graph given as links between nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm import tables
from marketlake.session import scratch_path


def _ranked(node: str, turn: int) -> Column:
    """The node behind its rank in this round: none in even rounds, which leaves the node's own order."""
    rank = F.xxhash64(F.lit(turn), node) if turn % 2 else F.lit(0)
    return F.struct(rank.alias("rank"), F.col(node).alias("node"))


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); components are named by one of their nodes.

    Each round ranks the nodes, moves each to the lowest-ranked of itself and its neighbours, and
    keeps the links between the nodes that are left. Ranks are the nodes' own order in the first
    round and every other one, which gathers stars around their smallest node at once, and new
    random numbers in between, which shrink long chains by a constant factor. A node moved to stays
    linked with where it moves itself, so following the moves of all rounds in order leads all
    nodes of a component to one. Null nodes and links from a node to itself are ignored; without
    links the result is empty.
    """
    spark = links.sparkSession
    links = links.select("a", "b").where("a <> b")
    moves: list[DataFrame] = []
    while True:
        links = tables.saved(links, scratch_path(spark, "component-links"))
        if links.isEmpty():
            break
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best, own = F.min(_ranked("b", len(moves))), _ranked("a", len(moves))
        moved = both.groupBy("a").agg(best.alias("best")).select(F.col("a").alias("node"), F.least("best", own)["node"].alias("to"))
        moved = tables.saved(moved, scratch_path(spark, "component-moves"))
        moves.append(moved)
        of_a = moved.select(F.col("node").alias("a"), F.col("to").alias("x"))
        of_b = moved.select(F.col("node").alias("b"), F.col("to").alias("y"))
        ends = links.join(of_a, "a").join(of_b, "b").where("x <> y")
        links = ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    out = moves[0].select("node", F.col("to").alias("component"))
    for later in moves[1:]:
        step = later.select(F.col("node").alias("component"), "to")
        out = out.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return out
