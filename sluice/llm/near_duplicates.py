"""Near-duplicate documents by SimHash fingerprints and pivot distances.

Every text gets a 64-bit SimHash of its word shingles.  For each different
fingerprint a row of the pivot table is computed once: its Hamming distances
to a fixed set of reference fingerprints.  By the triangle inequality two
fingerprints within ``radius`` bits differ by at most ``radius`` in every
coordinate, so a pair with a larger coordinate difference is discarded and
only survivors are verified bit by bit.  Verified pairs link documents, and
linked documents form groups.

SimHash values spread evenly over all bit patterns, and then a coordinate
rules out less than half of all pairs.  Pairs are therefore first drawn from
block tables (``sluice.llm.hamming``), which lose none within the radius.

Texts are lower-cased (A-Z only).  A text with fewer words than a shingle is
one shingle; null, empty and blank texts have fingerprint zero and form one
group with everything near it.  Equal fingerprints are one node, however
many documents share them, so large groups of copies cost no pairs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.hamming import pairs_within, signed
from sluice.llm.storage import short_batches, written

# Fingerprints that may share a key of a block table by chance.
PER_KEY = 16
SEED = 42
# Shingles voted on at once, which bounds memory for very long texts.
BATCH = 1 << 16


def simhash_bits(text: bytes, shingle: int) -> int:
    """The unsigned 64-bit SimHash of a text."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = ends - [len(w) + 1 for w in words]
    n = max(len(words) - shingle + 1, 1)
    spans = list(zip(starts[:n].tolist(), (ends[-n:] - 1).tolist()))
    votes = np.zeros(64, np.int64)
    for i in range(0, n, BATCH):
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in spans[i:i + BATCH]], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """SimHash of ``text`` as a signed long."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([signed(simhash_bits(t, shingle)) for t in texts], dtype="int64")

    return fingerprints(F.coalesce(text, F.lit("")).cast("binary"))


def reference_fingerprints(count: int = 16) -> list[int]:
    """Fixed references spread over the bit patterns."""
    return [int(x) for x in np.random.default_rng(SEED).integers(0, 1 << 64, count, dtype=np.uint64)]


def pivot_table(fingerprint: Column, references: list[int]) -> list[Column]:
    """Distances to all references, eight to a long."""
    distances = [F.bit_count(fingerprint.bitwiseXOR(F.lit(signed(r)).cast("bigint"))).cast("bigint") for r in references]
    return [reduce(lambda a, b: a.bitwiseOR(b), [F.shiftleft(d, 8 * i) for i, d in enumerate(distances[j:j + 8])])
            .alias(f"pivots{j // 8}") for j in range(0, len(distances), 8)]


def coordinates_close(left: Column, right: Column, radius: int) -> Column:
    """Whether eight packed coordinates all differ by at most ``radius``."""
    apart = [F.abs(F.shiftrightunsigned(left, 8 * i).bitwiseAND(F.lit(255))
                   - F.shiftrightunsigned(right, 8 * i).bitwiseAND(F.lit(255))) for i in range(8)]
    return F.greatest(*apart) <= radius


def blocks_for(fingerprints: int, radius: int) -> int:
    """The fewest blocks whose tables have keys long enough for so many fingerprints."""
    blocks = radius + 2
    while blocks < 2 * radius and fingerprints > PER_KEY << 64 * (blocks - radius) // blocks:
        blocks += 1
    return blocks


def near_duplicates(docs: DataFrame, radius: int = 4, shingle: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per document ``(id, fingerprint, component_id)``; the component is the smallest id reachable."""
    short_batches(docs.sparkSession)
    prints = written(docs.select(F.col(id_col), simhash(F.col(text_col), shingle).alias("fingerprint")), "fingerprints")
    references = reference_fingerprints()
    nodes = written(prints.groupBy("fingerprint").agg(F.min(id_col).alias("node")).select(
        "node", "fingerprint", *pivot_table(F.col("fingerprint"), references)), "pivot-table")
    pivots = [c for c in nodes.columns if c.startswith("pivots")]

    def close(left, right) -> Column:
        return reduce(lambda a, b: a & b, [coordinates_close(left(p), right(p), radius) for p in pivots])

    links = pairs_within(nodes, ["fingerprint"], "node", radius, blocks_for(nodes.count(), radius), close, tuple(pivots))
    groups = components(links)
    labels = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, radius: int = 4, shingle: int = 4) -> DataFrame:
    """``docs`` without those that have a near duplicate of smaller id in their group.

    Of rows with the same id and text one stays.
    """
    extra = near_duplicates(docs, radius, shingle).where("doc_id <> component_id").select("doc_id")
    kept = docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    # Comparing texts moves all of them, so it is left out where ids are unique.
    unique = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    return kept if unique else kept.dropDuplicates(["doc_id", "text"])
