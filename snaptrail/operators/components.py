"""Connected components of large graphs, in few rounds even along long chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node on the least node among them and itself:
    the larger neighbours, or else the node and its smaller ones."""
    both = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    if larger:
        both = both.unionByName(edges.select(F.col("a").alias("u"), F.col("b").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    joined = both.join(least, "u")
    moved = joined.where(F.col("v") > F.col("u")).select(F.col("m").alias("a"), F.col("v").alias("b")) if larger else \
        joined.select(F.col("m").alias("a"), F.col("v").alias("b")).unionByName(least.select(F.col("m").alias("a"), F.col("u").alias("b")))
    return moved.where(F.col("a") < F.col("b")).distinct()


def connected_components(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """``[node, component]``: every node of an undirected graph with the least node that it reaches.

    Alternates between hanging larger neighbours and smaller neighbours on the least
    one in reach, which about halves the length of chains each time, until only stars
    are left. There is no limit on the rounds: each one strictly lowers some node's
    neighbour. Rounds are checkpointed to the shared folder. Nodes are of any type
    with an order; edges with a null end are left out, a loop gives its node a row."""
    pairs = edges.select(src.alias("x"), dst.alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull()).distinct().checkpoint()
    now = pairs.where(F.col("x") != F.col("y")).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    mark = None
    while True:
        now = _star(_star(now, larger=True), larger=False).checkpoint()
        before, mark = mark, now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if mark == before:
            break
    loops = pairs.select(F.col("x").alias("node")).unionByName(pairs.select(F.col("y").alias("node"))).distinct()
    return loops.join(now.select(F.col("b").alias("node"), "a"), "node", "left").select("node", F.coalesce("a", "node").alias("component"))
