"""Exact Jaccard join of documents by the word shingles they share.

Two documents link when their sets of shingles have a Jaccard similarity of
at least ``percent`` / 100.

1. The universe of shingles is dealt into segments by hash, as many as the
   size band of a document needs.  Linked sets of up to ``u`` shingles differ
   in at most ``H = 2u(100 - percent) / (100 + percent)`` of them, so of more
   than H segments some hold equal subsets: the hash of a segment's subset
   is a signature.  In bands where few shingles may differ, half as many
   segments do, with the subset's one-deletion neighbourhood as signatures.
2. There are half as many segments again as needed, and each document leaves
   out as many of its costliest: those known to be common, then those with
   few shingles.  All documents rank signatures alike, so the cheapest one a
   linked pair shares is kept by both.  Costs are estimated on a sample of
   ``SAMPLE`` documents; a bad estimate costs time, never a link.
3. Documents that share a signature meet in the circle of its leader, a block
   of documents at a time.  Small parity sketches rule out most of them: two
   sets differ in at least as many shingles as their sketches do in bits.
4. Only the others' texts are read again.  Their similarity is computed
   exactly, and each document reports one link towards the smallest it is
   connected to, so no step makes a row per pair.  Blocks of one circle are
   compared with each other only if the circle is not connected by then.

Equal sets are one node, however many documents have them.  A-Z are
lower-cased.  A text with fewer words than a shingle is one shingle; null and
blank texts have none and link with nothing.  Rows without an id take no part
and have a null component.  Rows of the same id are one document in its
group.  An empty table stays empty.  Only the id and the text are read, so
other columns may have any name.  Sets are named by 64-bit hashes: beyond
some billion different texts a wider hash is due.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.repeated_passages import hashed_words
from sluice.llm.storage import short_batches, written

# Documents sampled for costs, and how many of them must share a signature that is common.
SAMPLE = 20_000
COMMON = 20
# Documents of a circle compared at once.
BLOCK = 512
# Sets of up to so many differing shingles use one-deletion neighbourhoods.
FEW = 3
# Sets a task remembers so as to skip repeated ones.
REMEMBERED = 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(29)) * ODD
    return x ^ x >> np.uint64(32)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Hashes of the different shingles of a text, in ascending order."""
    words, _ = hashed_words(text.lower())
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = mixed(out * ODD + words[i:i + len(out)])
    return np.unique(out)


def node_of(shingles: np.ndarray) -> int:
    """The signed 64-bit name of a set."""
    return int(mixed(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def size_bands(largest: int) -> np.ndarray:
    """First sizes of the bands, up to one beyond ``largest``; each is half as wide as its start."""
    out = [1]
    while out[-1] <= largest:
        out.append(max(out[-1] + 1, out[-1] * 3 // 2))
    return np.array(out)


BANDS = size_bands(1 << 40)


def signatures(shingles: np.ndarray, percent: int, common: np.ndarray | None) -> np.ndarray:
    """Signatures of a set in every size band where it may find a partner.

    ``common`` are signatures to avoid, in ascending order; without it all
    segments sign.
    """
    n = len(shingles)
    band = int(np.searchsorted(BANDS, n, "right")) - 1
    weights = mixed(shingles)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weights)])
    out = []
    while percent * BANDS[band] <= 100 * n:
        apart = int(2 * (BANDS[band + 1] - 1) * (100 - percent) // (100 + percent))
        if apart:  # otherwise only equal sets link, and they are one node
            neighbours = apart <= FEW
            spare = 0 if neighbours else (apart + 1) // 2
            segments = -(-(apart + 1) // 2) if neighbours else apart + 1 + spare
            segment = ((shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
            cuts = np.searchsorted(segment, np.arange(segments + 1))
            place = mixed(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
            subsets = sums[cuts[1:]] - sums[cuts[:-1]]
            signed = mixed(subsets + place)
            if neighbours:
                signed = np.unique(np.concatenate([signed, mixed(subsets[segment] - weights + place[segment])]))
            elif common is not None:
                known = common[np.minimum(np.searchsorted(common, signed), len(common) - 1)] == signed if len(common) else 0
                signed = signed[np.lexsort((signed, np.diff(cuts), 1 - known * np.ones(segments, int)))[spare:]]
            out.append(signed)
        band += 1
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Per slot whether an odd number of shingles falls there, 64 slots to a word; two to four slots a shingle."""
    slots = 1 << max((2 * len(shingles) - 1).bit_length(), 6)
    counts = np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def sets_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, n_shingles, node, sketch) of every text."""
    for batch in batches:
        found = [shingle_set(t, size) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in found], pa.int64()),
             pa.array([node_of(s) if len(s) else None for s in found], pa.int64()),
             pa.array([sketch(s).tobytes() if len(s) else None for s in found], pa.binary())],
            names=["doc_id", "n_shingles", "node", "sketch"])


def signed_sets(batches: Iterator[pa.RecordBatch], size: int, percent: int,
                common: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """(signature, leader, node) of every different set.

    A common signature already has a leader; its row is named after the node
    instead, so that no task gets all of them.
    """
    known, leaders = common.value if common else (None, None)
    seen: set[int] = set()
    for batch in batches:
        signed, nodes, led = [], [], []
        for text in batch.column(0).to_pylist():
            shingles = shingle_set(text, size)
            node = node_of(shingles) if len(shingles) else None
            if node is None or node in seen:
                continue
            if len(seen) == REMEMBERED:
                seen.clear()
            seen.add(node)
            own = signatures(shingles, percent, known)
            lead = np.full(len(own), node)
            if known is not None and len(known) and len(own):
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                hot = known[at] == own
                circles = np.unique(leaders[at[hot]])
                own = np.concatenate([own[~hot], mixed(circles.view(np.uint64) + np.uint64(node & (1 << 64) - 1))])
                lead = np.concatenate([np.full(len(own) - len(circles), node), circles])
            signed.append(own)
            led.append(lead)
            nodes.append(np.full(len(own), node))
        if signed:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (signed, led, nodes)],
                                             names=["signature", "leader", "node"])


def common_signatures(texts: DataFrame, size: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures that many sampled documents share, ascending, and a leader for each."""
    share = max(texts.count() // SAMPLE, 1)
    sample = texts.where(F.pmod(F.xxhash64("text", F.lit(5)), F.lit(share)) == 0)
    signed = sample.mapInArrow(partial(signed_sets, size=size, percent=percent, common=None),
                               "signature bigint, leader bigint, node bigint").distinct()
    found = signed.groupBy("signature").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("leader")).where(
        F.col("n") >= COMMON).toPandas()
    names = found["signature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    return names[order], found["leader"].to_numpy(np.int64)[order]


def connected(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the index of the first set that links connect it to."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[token] > 1
    owner, token = owner[shared], (np.cumsum(count > 1) - 1)[token[shared]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, [low, low + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], token[a:b] - low] = 1
        both += has @ has.T
    links = 100 * both.astype(np.int64) >= percent * (sizes[:, None] + sizes - both.astype(np.int64))
    np.fill_diagonal(links, True)
    first, before = np.arange(len(sets)), None
    while before is None or (first != before).any():
        before = first
        first = np.where(links, first, len(sets)).min(axis=1)
        first = first[first]
    return first


def with_partners(sizes: np.ndarray, sketches: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets may have a partner among the others, as far as their sketches tell."""
    width = min(len(s) for s in sketches)
    folded = np.stack([np.bitwise_xor.reduce(s.reshape(-1, width)) for s in sketches])
    likely = np.zeros(len(sizes), bool)
    for i in range(len(sizes) - 1):
        apart = np.bitwise_count(folded[i] ^ folded[i + 1:]).sum(axis=1, dtype=np.int64)
        near = apart * (100 + percent) <= (100 - percent) * (sizes[i] + sizes[i + 1:])
        likely[i] |= near.any()
        likely[i + 1:] |= near
    return likely


def blocks_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list]]:
    """Name and other columns of each block of two rows or more; its rows follow each other."""
    name, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[0] != name:
                if len(rows) > 1:
                    yield name, list(zip(*rows))[1:]
                name, rows = row[0], []
            rows.append(row)
    if len(rows) > 1:
        yield name, list(zip(*rows))[1:]


def likely_members(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """(name, node) of the members of each block that may have a partner there."""
    for name, (nodes, sizes, raw) in blocks_in(batches):
        likely = with_partners(np.array(sizes), [np.frombuffer(r, np.uint64) for r in raw], percent)
        if likely.any():
            own = np.array(nodes)[likely]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), name)), pa.array(own)], names=["name", "node"])


def block_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the members of each block as all links in it do."""
    for _, (nodes, raw) in blocks_in(batches):
        nodes = np.array(nodes)
        first = nodes[connected([np.frombuffer(r, np.uint64) for r in raw], percent)]
        if (first != nodes).any():
            yield pa.RecordBatch.from_arrays([pa.array(first[first != nodes]), pa.array(nodes[first != nodes])], names=["a", "b"])


def stored_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingle_set(t, size) for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([node_of(s) for s in found], pa.int64()),
                                          pa.array([s.tobytes() for s in found], pa.binary())], names=["node", "shingles"])


def by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("name").sortWithinPartitions("name")


def likely(blocks: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Members of ``blocks`` (block, node) that may have a partner there: name, node."""
    rows = blocks.join(nodes, "node").select(F.xxhash64("block").alias("name"), "node", "n_shingles", "sketch")
    return written(by_block(rows).mapInArrow(partial(likely_members, percent=percent), "name bigint, node bigint"),
                   "likely-members")


def linked(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members (name, node) of the same block."""
    rows = members.join(sets, "node").select("name", "node", "shingles")
    return written(by_block(rows).mapInArrow(partial(block_links, percent=percent), "a bigint, b bigint"), "shingle-links")


def links_of(texts: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the same nodes as all pairs similar enough."""
    spark = texts.sparkSession
    common = spark.sparkContext.broadcast(common_signatures(texts.select("text"), size, percent))
    signed = texts.select("text").mapInArrow(partial(signed_sets, size=size, percent=percent, common=common),
                                             "signature bigint, leader bigint, node bigint")
    first = F.first("node").over(Window.partitionBy("signature").orderBy("node").rowsBetween(Window.unboundedPreceding, 0))
    led = F.when(F.col("leader") == F.col("node"), first).otherwise(F.col("leader"))
    circles = written(signed.select("node", led.alias("leader")).where("node <> leader").distinct(), "circles")
    common.destroy()

    sizes = circles.groupBy("leader").agg(F.ceil((F.count(F.lit(1)) + 1) / BLOCK).cast("int").alias("parts"))
    dealt = written(circles.join(sizes, "leader").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")),
                    "circle-parts")
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    leaders = sizes.select("leader", every_part.alias("part")).select(
        F.struct("leader", "part").alias("block"), F.col("leader").alias("node"))
    members = likely(dealt.select(F.struct("leader", "part").alias("block"), "node").union(leaders), nodes, percent)

    # Members of circles in several parts may also have partners in another part.
    large = dealt.where("parts > 1")
    needed = members.select("node").union(large.select("node")).distinct().join(nodes, "node").select("doc_id").distinct()
    # A merge join costs the same share of the input at every size.
    sets = written(texts.join(needed.hint("merge"), "doc_id", "left_semi").select("text").mapInArrow(
        partial(stored_sets, size=size), "node bigint, shingles binary").dropDuplicates(["node"]), "shingle-sets")
    links = linked(members, sets, percent)
    if large.isEmpty():
        return links

    # Parts of a circle that links connect by now need no comparison.
    groups = components(links)
    component = F.coalesce("component", "node").alias("component")
    apart = large.join(groups, "node", "left").groupBy("leader").agg(
        F.min(component).alias("low"), F.max(component).alias("high")).where("low < high").select("leader")
    crossed = large.join(apart, "leader", "left_semi").select("leader", "part", "node", every_part.alias("other")).where(
        "part <> other").select(
        F.struct("leader", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).alias("block"), "node")
    return links.union(linked(likely(crossed, nodes, percent), sets, percent))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per document ``(doc_id, n_shingles, component_id)``: the smallest document that links reach."""
    short_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    sets = written(texts.mapInArrow(partial(sets_of, size=size), f"doc_id {id_type}, n_shingles bigint, node bigint, sketch binary"),
                   "set-names")
    named = sets.where("doc_id IS NOT NULL AND node IS NOT NULL")
    nodes = written(named.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                                              F.first("sketch").alias("sketch")), "set-nodes")
    groups = components(links_of(texts.where("doc_id IS NOT NULL"), nodes, size, percent))
    grouped = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("node", "component_id")
    alone = sets.where("doc_id IS NULL OR node IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.join(labels, "node").select("doc_id", "n_shingles", "component_id").union(alone)
