"""Resharding at minimum cost: fill new shards while moving the fewest bytes.

Rows of a table lie in shards of uneven size; new shards have a capacity
each.  Within an old shard, rows are dealt into blocks by a hash.  Only the
sizes of shards reach the driver, where a minimum-cost flow decides how many
bytes go from each old shard to each new one (staying costs nothing).
Blocks then follow the flow as wholes, and only the shards whose content
changes are rewritten.

Blocks of large rows come first in a shard's order, so that the cuts between
transfers fall among small ones and shard sizes stay close to the flow.

The size of a row is the UTF-8 length of its text plus one; a null text
counts as none.  Repeated rows are placed one by one.  An empty table gives
empty shards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.joins import join_small
from sluice.llm.columns import without
from sluice.llm.storage import written

# Blocks per old shard and size class (powers of two), unless they would be larger than ``BLOCK_BYTES``.
BLOCKS = 512
BLOCK_BYTES = 16 << 20
# Text in one new file, about.
FILE_BYTES = 64 << 20


@dataclass(frozen=True)
class Transfer:
    old: int
    new: int
    size: int


def cheapest_transfers(sizes: dict[int, int], capacities: dict[int, int],
                       cost=lambda old, new: int(old != new)) -> list[Transfer]:
    """Minimum-cost flow from old shards to new ones.

    Augments along the cheapest path of the residual network until all
    bytes have a place.  The network has one node per shard, so this is
    small however large the table.
    """
    if sum(sizes.values()) > sum(capacities.values()):
        raise ValueError("the new shards are too small for the rows")
    flow: dict[tuple[int, int], int] = {}
    left, room = dict(sizes), dict(capacities)
    while any(left.values()):
        # Bellman-Ford from every old shard with bytes left.
        dist = {("old", a): 0 for a, n in left.items() if n}
        via: dict = {}
        changed = True
        while changed:
            changed = False
            for a in sizes:
                for b in capacities:
                    steps = [(("old", a), ("new", b), cost(a, b))]
                    if flow.get((a, b)):
                        steps.append((("new", b), ("old", a), -cost(a, b)))
                    for u, v, c in steps:
                        if u in dist and dist[u] + c < dist.get(v, float("inf")):
                            dist[v], via[v], changed = dist[u] + c, u, True
        end = min((("new", b) for b, n in room.items() if n and ("new", b) in dist), key=lambda v: (dist[v], v))
        path, at = [], end
        while at in via:
            path.append((via[at], at))
            at = via[at]
        back = [flow[(v[1], u[1])] for u, v in path if u[0] == "new"]
        moved = min([left[at[1]], room[end[1]], *back])
        for u, v in path:
            key = (u[1], v[1]) if u[0] == "old" else (v[1], u[1])
            flow[key] = flow.get(key, 0) + (moved if u[0] == "old" else -moved)
        left[at[1]] -= moved
        room[end[1]] -= moved
    return [Transfer(a, b, n) for (a, b), n in sorted(flow.items()) if n]


def even_capacities(total: int, shards: int) -> dict[int, int]:
    return {i: (total + i) // shards for i in range(shards)}


def row_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def block_plan(sized: DataFrame, shards: int) -> tuple[DataFrame, list[Transfer]]:
    """Per block its new shard and its first slot there; and the transfers."""
    spark = sized.sparkSession
    blocks = written(sized.groupBy("old_shard", "_block").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")), "shard-blocks")
    sizes = {r.old_shard: int(r.bytes) for r in blocks.groupBy("old_shard").agg(F.sum("bytes").alias("bytes")).collect()}
    transfers = cheapest_transfers(sizes, even_capacities(sum(sizes.values()), shards))
    # Each old shard keeps its first bytes; what moves is cut from the rest.
    cuts, at = [], dict.fromkeys(sizes, 0)
    for t in sorted(transfers, key=lambda t: (t.old, t.new != t.old, t.new)):
        cuts.append((t.old, at[t.old], at[t.old] + t.size, t.new))
        at[t.old] += t.size
    cuts = spark.createDataFrame(cuts, "old_shard int, low bigint, high bigint, shard int")
    upto = Window.partitionBy("old_shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.sum("bytes").over(upto) - F.floor(F.col("bytes") / 2) - 1
    placed = blocks.withColumn("middle", middle).join(F.broadcast(cuts), "old_shard").where(
        "middle >= low AND middle < high")
    before = Window.partitionBy("shard").orderBy("old_shard", "_block").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("old_shard", "_block", "shard",
                         F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_slot")), transfers


def reshard(rows: DataFrame, old_shard: Column, shards: int, id_col: str = "doc_id", text_col: str = "text",
            file_bytes: int = FILE_BYTES) -> tuple[DataFrame, list[Transfer]]:
    """``rows`` with old_shard, size, shard and slot (gapless from 0 per shard).

    Blocks and files grow in number with the table, not in size.  Input columns
    named like these are replaced.  A row is never split, however long its text.
    """
    size_class = F.lit(40) - F.floor(F.log2(F.col("size"))).cast("int")
    sized = without(rows, "old_shard", "size", "shard", "slot", "_block").withColumns(
        {"old_shard": old_shard.cast("int"), "size": row_size(F.col(text_col))})
    total = sized.agg(F.sum("size")).first()[0] or 0
    blocks, files_per_shard = max(BLOCKS, total // BLOCK_BYTES), max(-(-total // (shards * file_bytes)), 4)
    sized = sized.withColumn(
        "_block", size_class * blocks + F.pmod(F.xxhash64(F.col(id_col), F.lit("block")), F.lit(blocks)))
    plan, transfers = block_plan(sized.select("old_shard", "_block", "size"), shards)
    placed = join_small(sized, plan, ["old_shard", "_block"])
    by_file = placed.withColumn("_file", F.pmod("_block", F.lit(files_per_shard)))
    within = Window.partitionBy("shard", "_file", "old_shard", "_block").orderBy(id_col, F.xxhash64(text_col))
    slots = by_file.repartition("shard", "_file").withColumn(
        "slot", (F.col("first_slot") + F.row_number().over(within) - 1).cast("bigint"))
    return slots.drop("_block", "_file", "first_slot"), transfers


def changed_shards(transfers: list[Transfer]) -> set[int]:
    """Shards that lose or gain rows."""
    return {s for t in transfers if t.old != t.new for s in (t.old, t.new)}


def rewrite_shards(placed: DataFrame, transfers: list[Transfer], folder: str) -> DataFrame:
    """Write the new content of every changed shard to ``folder/shard=N``.

    Returns all rows: those of changed shards from the new files, those of
    unchanged shards from where they already lie.
    """
    changed = sorted(changed_shards(transfers))
    moves = F.col("shard").isin(changed)
    placed.where(moves).write.option("compression", "zstd").partitionBy("shard").parquet(folder)
    schema = placed.schema
    fresh = placed.sparkSession.read.schema(schema).parquet(folder).select(placed.columns)
    if {t.new for t in transfers} <= set(changed):
        return fresh
    return fresh.unionByName(placed.where(~moves))
