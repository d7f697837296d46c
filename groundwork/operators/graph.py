"""Connected components of an edge list by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwork.session import shared_dir


def connected_components(edges: DataFrame, rounds: list[int] | None = None) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has two columns of one orderable type; their names do not matter.
    Edges with a NULL end are ignored, a self-loop makes its node appear.
    Returns ``node, component``.

    Each round every node moves to whichever of itself and its neighbours has
    the lowest pseudo-random priority, and the edge list is rewritten between
    the nodes that remain. Priorities are drawn anew per round, so a constant
    share of the nodes disappears whatever their ids or the shape of the
    graph: rounds grow with the logarithm of the longest chain and the edge
    list shrinks geometrically. There is no limit on rounds. Every round is
    checkpointed to the shared folder. ``rounds``, if given, receives the
    number of edges left after each round.
    """
    shared_dir(edges.sparkSession)
    a, b = edges.columns
    pairs = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    nodes = pairs.select("u").union(pairs.select("v")).distinct().checkpoint()
    left = _both_ways(pairs).checkpoint()
    labels = nodes.select(F.col("u").alias("node"), F.col("u").alias("at"))
    moves = []
    while not left.isEmpty():
        def order(c: str):
            return F.struct(F.xxhash64(F.col(c), F.lit(len(moves))).alias("p"), F.col(c).alias("n"))
        move = (left.groupBy("u").agg(F.min(order("v")).alias("best"))
                    .select("u", F.least(F.col("best"), order("u"))["n"].alias("to")).checkpoint())
        moves.append(move)
        left = _both_ways(
            left.join(move, "u").select(F.col("to").alias("x"), F.col("v").alias("u"))
                .join(move, "u").select(F.col("x").alias("u"), F.col("to").alias("v"))).checkpoint()
        if rounds is not None:
            rounds.append(left.count())
    for move in moves:
        labels = (labels.join(move.withColumnRenamed("u", "at"), "at", "left")
                        .select("node", F.coalesce("to", "at").alias("at")))
    labels = labels.checkpoint() if moves else labels
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Every edge in both directions once, without self-loops."""
    kept = pairs.where(F.col("u") != F.col("v"))
    return kept.union(kept.select("v", "u")).distinct()
