"""Merkle manifest of a dataset: one hash that vouches for every row.

Every row is hashed to a leaf.  The leaves of a group (a source, say) are put
in order and hashed together three at a time, level by level, up to the
group's subroot; the subroots of all groups are hashed together in the same
way up to the root.  Whoever holds the root can check a single row with its
proof: the siblings on its way up.

1. Every seven levels of a tree are cut into superblocks of 2,187 consecutive
   nodes, so a task only ever holds one of them, however large the group.
   Each superblock is reduced to one node; these are the nodes of the next
   tier.
2. On the way back down, the nodes of each superblock are cogrouped with the
   one outer node they need, whose proof is already known.  The same task
   reduces the superblock again, joins both parts of every proof and folds
   the row that was received back up to a root.

A leaf is the hash of its fields: the length in bytes, a colon and the value
of each, or a hyphen for null.  Rows are ordered by id (null first), then by
leaf, so repeated rows give one result in any order.  Groups are ordered by
name, null first.  Very long texts are hashed where they are read and never
moved.  An empty table has no proofs.  Only the named columns are read, so
others may have any name.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.joins import join_small
from sluice.llm.storage import written

ARITY = 3


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(fields: list[Column]) -> Column:
    """Hash of a row's fields, in lower-case hex."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def reduced(nodes: list[str], lone: bool, levels: int) -> tuple[str, list[str]]:
    """The top node of a superblock, and the steps from each of its nodes up to there.

    A step is a run of siblings in order, with ``*`` for the node itself, and
    ends with a slash.  A superblock that is ``lone`` in its tree stops at one
    node, others go up ``levels`` levels.
    """
    steps, own, level = [""] * len(nodes), nodes, 0
    while len(own) > 1 if lone else level < levels:
        width, above = ARITY ** level, []
        for first in range(0, len(own), ARITY):
            run = own[first:first + ARITY]
            above.append(digest("".join(run)))
            for i in range(len(run)):
                step = "".join(run[:i]) + "*" + "".join(run[i + 1:]) + "/"
                for at in range((first + i) * width, min((first + i + 1) * width, len(nodes))):
                    steps[at] += step
        own, level = above, level + 1
    return own[0], steps


def folded(node: str, proof: str) -> str:
    """The root that ``node`` leads to by the steps of ``proof``."""
    for step in proof.split("/")[:-1]:
        node = digest(step.replace("*", node))
    return node


def with_places(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, gapless from 0 in this order, by ranges rather than in one task."""
    row = F.monotonically_increasing_id()
    ranged = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"part": F.shiftright(row, 33), "place": row.bitwiseAND(F.lit((1 << 33) - 1))}), "ranges")
    starts, before = [], 0
    for r in ranged.groupBy("part").count().orderBy("part").collect():  # one row per task
        starts.append((r["part"], before))
        before += r["count"]
    starts = rows.sparkSession.createDataFrame(starts, "part bigint, before bigint")
    return ranged.join(F.broadcast(starts), "part").withColumn("place", F.col("place") + F.col("before")).drop(
        "part", "before")


def in_superblocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / ARITY ** levels))


def tier_above(nodes: DataFrame, levels: int) -> DataFrame:
    """One node per superblock of ``nodes`` (tree, place, size of the tree, node)."""

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        first = rows.iloc[0]
        node, _ = reduced(rows["node"].tolist(), first["size"] <= ARITY ** levels, levels)
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["block"]], "size": [-(-first["size"] // ARITY ** levels)],
                             "node": [node]})

    return written(in_superblocks(nodes, levels).groupBy("tree", "block").applyInPandas(
        top, "tree bigint, place bigint, size bigint, node string"), "merkle-nodes")


def proven(nodes: DataFrame, outer: DataFrame, levels: int, received: bool = False) -> DataFrame:
    """``nodes`` with their proofs, given the ``proof`` of each superblock's top node.

    ``received`` nodes have a second hash, ``copy`` (null if equal), which is folded up to a root.
    """
    extra = ["subroot", "root"] if received else []
    columns = ["id", "node", "proof", "subroot", "root", "folded_root"] if received else ["tree", "place", "node", "proof"]

    def finished(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        _, steps = reduced(rows["node"].tolist(), rows["size"].iat[0] <= ARITY ** levels, levels)
        proofs = [s + above["proof"].iat[0] for s in steps]
        rows = rows.assign(proof=proofs, **{c: above[c].iat[0] for c in extra})
        if received:
            held = rows["copy"].where(rows["copy"].notna(), rows["node"])
            rows["folded_root"] = [folded(n, p) for n, p in zip(held, proofs)]
        return rows[columns]

    types = {"tree": "bigint", "place": "bigint", "id": dict(nodes.dtypes).get("id")}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in columns)
    return in_superblocks(nodes, levels).groupBy("tree", "block").cogroup(
        outer.toDF(*["block" if c == "place" else c for c in outer.columns]).groupBy("tree", "block")).applyInPandas(finished, schema)


def tiers_of(nodes: DataFrame, largest: int, levels: int) -> list[DataFrame]:
    """The nodes and those of every tier above, up to one per tree."""
    tiers = [nodes]
    while largest > 1:
        tiers.append(tier_above(tiers[-1], levels))
        largest = -(-largest // ARITY ** levels)
    return tiers


def proofs(docs: DataFrame, fields: list[str], group: str = "source", id_col: str = "doc_id",
           received: dict[str, Column] | None = None, levels: int = 7) -> DataFrame:
    """Per row ``(id, leaf, subroot, root, proof, folded_root)``.

    ``received`` gives the columns that differ in the copy to check;
    ``folded_root`` equals ``root`` if the copy is the row that was hashed.
    """
    received = received or {}
    rows = written(docs.select(
        F.col(group).alias("name"), F.col(id_col).alias("id"), leaf([F.col(f) for f in fields]).alias("node"),
        leaf([received.get(f, F.col(f)) for f in fields]).alias("copy")).withColumn(
        "copy", F.when(F.col("copy") != F.col("node"), F.col("copy"))), "merkle-leaves")
    placed = written(with_places(rows, ["name", "id", "node"]), "merkle-order")
    trees = written(with_places(placed.groupBy("name").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size")),
                                ["name"]).withColumnRenamed("place", "tree"), "merkle-trees")
    largest = trees.agg(F.max("size"), F.count(F.lit(1))).first()
    leaves = join_small(placed, trees.withColumnRenamed("name", "tree_name"), F.col("name").eqNullSafe(F.col("tree_name"))).select(
        "tree", (F.col("place") - F.col("first")).alias("place"), "size", "node", "id", "copy")

    tiers = tiers_of(leaves, largest[0] or 0, levels)
    subroots = tiers[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"),
                                F.lit(largest[1]).cast("bigint").alias("size"), "node")
    above = tiers_of(subroots, largest[1], levels)
    known = above[-1].select("tree", "place", "node", F.lit("").alias("proof"))
    top = known.first()
    for nodes in reversed(above[:-1]):
        known = proven(nodes, known, levels)
    # The last nodes are the subroots: each is the one node at the top of its own tree.
    known = known.select(F.col("place").alias("tree"), F.lit(0).cast("bigint").alias("place"), "node", "proof")
    names = known.select("tree", F.col("node").alias("subroot"), F.lit(top and top.node).cast("string").alias("root"))
    for nodes in reversed(tiers[1:-1]):
        known = proven(nodes, known, levels)
    return proven(leaves, known.join(names, "tree"), levels, received=True).withColumnRenamed("node", "leaf")
