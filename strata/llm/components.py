"""Connected components of a graph whose links no machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from strata.workspace import Lakehouse


def connected_components(links: DataFrame, a: str, b: str, store: Lakehouse, name: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node that has a link to another.

    Distributed union-find: every round links each node's larger neighbours to
    its smallest one, then each node and its smaller neighbours to the smallest
    of them, until nothing changes.  Each round is written to ``store``, so a lost
    executor costs one round.  Links to a node itself, repeated links and links
    with a null end are allowed and add nothing.
    """
    pairs = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    pairs, state, turn = store.save(pairs, f"{name}-0"), None, 0
    while True:
        both = pairs.union(pairs.select("component", "node"))
        low = both.groupBy("node").agg(F.min("component").alias("low"))
        large = both.join(low, "node").where("component > node").select(
            F.col("component").alias("node"), F.least("node", "low").alias("component"))
        low = large.groupBy("node").agg(F.min("component").alias("low"))
        small = large.join(low, "node").where("component != low").select(
            F.col("component").alias("node"), F.col("low").alias("component"))
        turn += 1
        pairs = store.save(small.union(low.select("node", F.col("low").alias("component"))).distinct(), f"{name}-{turn}")
        now = tuple(pairs.select(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
        if now == state:
            return pairs
        state = now
