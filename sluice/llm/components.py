"""Connected components of a link table, computed on the cluster.

Alternates two rounds until nothing changes: every node links its larger
neighbours to the smallest node near it, then its smaller ones.  Links end
up as stars around each component's smallest node after a number of rounds
that grows with the logarithm of the longest chain.  Each round is written
to the checkpoint folder, so neither lineage nor driver memory grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import checkpoint_root


def _rewired(links: DataFrame, larger: bool) -> DataFrame:
    """One round: ``links`` are (a, b) with a < b; so is the result."""
    if larger:
        near = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    else:
        near = links.select(F.col("b").alias("u"), F.col("a").alias("v"))
    lowest = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    linked = near.join(lowest, "u")
    if larger:
        out = linked.where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        out = linked.select(F.col("m").alias("a"), F.col("v").alias("b")).union(
            lowest.select(F.col("m").alias("a"), F.col("u").alias("b")))
    return out.where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns a, b); component is the smallest node reachable."""
    checkpoint_root(links.sparkSession)
    state = F.struct(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"))
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    links = links.checkpoint()
    before, now = None, links.agg(state).first()[0]
    while now != before:
        links = _rewired(_rewired(links, larger=True), larger=False).checkpoint()
        before, now = now, links.agg(state).first()[0]
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select("a", "a").distinct())
