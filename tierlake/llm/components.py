"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.tables import keep


def _toward_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest id next to it.

    ``both_ways`` looks at all neighbours and moves the larger ones; otherwise
    only the smaller neighbours and the node itself move.
    """
    flipped = links.select(F.col("low").alias("high"), F.col("high").alias("low"))
    seen = (links.unionByName(flipped) if both_ways else links).select(
        F.col("high").alias("node"), F.col("low").alias("near"))
    smallest = seen.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    near = seen.join(smallest, "node")
    if both_ways:
        moved = near.filter("near > node").select("least", F.col("near").alias("other"))
    else:
        moved = near.select("least", F.explode(F.array("node", "near")).alias("other"))
    return (moved.filter("other <> least")
            .select(F.col("least").alias("low"), F.col("other").alias("high")).distinct())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node``, ``component`` for every node with a link: the smallest node id it can reach.

    Large-star and small-star steps alternate until nothing moves, which takes
    a number of rounds that grows with the logarithm of the graph. Each round
    is written out, so a lost executor costs at most that round. Links with a
    NULL end or from a node to itself are left out.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    links = keep(links.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                 .select(low.alias("low"), high.alias("high")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        state = now
        links = keep(_toward_smallest(_toward_smallest(links, True), False), "links")
