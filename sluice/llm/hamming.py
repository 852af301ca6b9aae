"""All pairs of bit fingerprints within a Hamming radius, by block tables.

The bits are cut into ``blocks`` blocks.  Two fingerprints that differ in at
most ``radius`` bits agree on at least ``blocks - radius`` of them, so they
meet in the table that holds just these blocks.  A join on (table, bits of
its blocks) therefore finds every pair, and a check of the real distance
keeps the right ones.  A pair that agrees on more blocks meets in several
tables and is reported by the first only.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = 64


def signed(bits: int) -> int:
    """A 64-bit pattern as Spark's signed long."""
    return bits - (1 << WORD) if bits >> (WORD - 1) else bits


def block_masks(words: int, blocks: int) -> list[list[int]]:
    """Per block, the mask of its bits in each of ``words`` longs."""
    total = words * WORD
    cuts = [total * i // blocks for i in range(blocks + 1)]
    whole = (1 << WORD) - 1
    return [[(((1 << b) - (1 << a)) >> (WORD * w)) & whole for w in range(words)] for a, b in zip(cuts, cuts[1:])]


def distance(left: list[Column], right: list[Column]) -> Column:
    out = F.lit(0)
    for a, b in zip(left, right):
        out = out + F.bit_count(a.bitwiseXOR(b))
    return out


def pairs_within(prints: DataFrame, words: list[str], node: str, radius: int, blocks: int,
                 keep=lambda left, right: F.lit(True), carry: tuple[str, ...] = ()) -> DataFrame:
    """Pairs ``(a, b, bits)`` of nodes, ``a < b``, at most ``radius`` bits apart.

    ``prints`` has one row per different fingerprint: its longs ``words``,
    its ``node`` id and the columns ``carry``.  ``keep(left, right)`` gets a
    way to name the columns of either side and may rule out pairs before
    their distance is taken.
    """
    masks = block_masks(len(words), blocks)
    tables = list(combinations(range(blocks), blocks - radius))
    # Blocks before the last one of a table that are not in it: if a pair
    # agrees on one of these too, an earlier table reports it.
    earlier = [sum(1 << b for b in range(max(t)) if b not in t) for t in tables]
    entries = F.array(*[
        F.struct(F.lit(i).alias("t"), F.lit(earlier[i]).alias("earlier"), *[
            F.col(w).bitwiseAND(F.lit(signed(sum(masks[b][j] for b in t))).cast("bigint")).alias(f"k{j}")
            for j, w in enumerate(words)])
        for i, t in enumerate(tables)])
    rows = prints.select(node, *words, *carry, F.explode(entries).alias("e")).select(
        node, *words, *carry, "e.*")
    left, right = rows.alias("l"), rows.alias("r")

    def side(name: str):
        return lambda c: F.col(f"{name}.{c}")

    lc, rc = side("l"), side("r")
    agreed = F.lit(0)
    for b, mask in enumerate(masks):
        apart = F.lit(0).cast("bigint")
        for j, w in enumerate(words):
            if mask[j]:
                apart = apart.bitwiseOR(lc(w).bitwiseXOR(rc(w)).bitwiseAND(F.lit(signed(mask[j])).cast("bigint")))
        agreed = agreed + F.when(apart == 0, F.lit(1 << b)).otherwise(F.lit(0))
    bits = distance([lc(w) for w in words], [rc(w) for w in words])
    same_key = lc("t") == rc("t")
    for j in range(len(words)):
        same_key &= lc(f"k{j}") == rc(f"k{j}")
    met = same_key & (lc(node) < rc(node)) & keep(lc, rc) & (bits <= radius) & (agreed.bitwiseAND(lc("earlier")) == 0)
    # Every row stands in all tables, which size estimates miss: a broadcast would not fit into the driver.
    return left.join(right.hint("merge"), met).select(lc(node).alias("a"), rc(node).alias("b"), bits.alias("bits"))
