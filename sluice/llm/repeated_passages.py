"""Removing passages that repeat across documents, with phrase automata.

A passage repeats when a window of ``WINDOW`` consecutive words also starts
in a document with a smaller id.  Every word that such a window covers is
removed.

1. Exact copies are found by a hash of the text: all their words repeat.
   Otherwise each window has a marker: the rarest-looking of its four-word
   phrases, chosen by content alone, so that equal windows have equal
   markers.
2. Documents are packed into groups of some megabytes.  The markers of each
   group meet those of all others, dealt by marker, and a marker in two
   different texts confirms that something recurs.  Every group is told which
   of its own markers are confirmed.
3. Each group compiles these into an Aho-Corasick automaton of its own and
   streams the markers of its documents through it to locate all their
   occurrences.  Windows without a confirmed marker are unique and need no
   further look.
4. The located windows meet by a 64-bit hash of their words: a window goes
   if the smallest document with that hash is not its own.
5. Each document is rewritten once without the covered words.

Every text is read a fixed number of times, an automaton is never larger than
its group's text, and no marker passes through the driver.  A passage shared
by very many documents is thinned out before any shuffle: a group sends its
marker for two texts at most, and only the smallest document asks for the
window, the others already know an earlier one.

Null texts have no words and stay null; texts shorter than a window stay as
they are.  Repeated ids count as one document.  An empty table stays empty.
Input columns named like a result are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.columns import WORD_GAPS, without
from sluice.llm.storage import short_batches, written

WINDOW = 13
PHRASE = 4
# A word is coded in 12 bits, a phrase in 48.
CODE_BITS = 12
# Characters (of 64 each) that name a phrase in an automaton.  Two phrases
# may share a name; that only costs a comparison.
NAME_CHARS = 5
# Bytes of text in a group of documents; a longer text has a group of its own.
GROUP_BYTES = 1 << 22
# Bytes of text whose markers are compared in one task.
SHARE_BYTES = 1 << 25
WORD = re.compile(rb"[^\x20\x09-\x0d]+")


# A random 64-bit value for each byte, and the base of the polynomial that
# adds them up.  The base is odd, so it has an inverse modulo 2**64.
BYTE_VALUES = np.random.default_rng(13).integers(1, 1 << 64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
IS_GAP = np.isin(np.arange(256), np.frombuffer(WORD_GAPS.encode(), np.uint8))
# Bytes hashed at once, which bounds memory for very long texts; a longer word
# counts as a whole.
CHUNK = 1 << 18
GAP = re.compile(rb"[\x20\x09-\x0d]")


@lru_cache(maxsize=64)
def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the length in bytes of every word."""
    parts, start = [], 0
    while len(text) - start > CHUNK and (cut := GAP.search(text, start + CHUNK)):
        parts.append(hashed_chunk(text[start:cut.start()]))
        start = cut.start()
    parts.append(hashed_chunk(text[start:]))
    return parts[0] if len(parts) == 1 else tuple(np.concatenate(x) for x in zip(*parts))


def hashed_chunk(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and lengths of words that are hashed together.

    Sums of byte values times powers of the base, shifted back to where each
    word starts.
    """
    raw = np.frombuffer(text, np.uint8)
    bounds = np.ones(len(raw) + 2, bool)
    bounds[1:-1] = IS_GAP[raw]
    edges = np.flatnonzero(bounds[1:] != bounds[:-1])
    starts, ends = edges[::2], edges[1::2]
    room = 1 << max(len(raw), 1).bit_length()
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[raw] * powers(BASE, room)[:len(raw)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), room)[starts]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32), ends - starts


def window_markers(hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of every phrase, and per window the index of the phrase that marks it."""
    codes = (hashes & np.uint64((1 << CODE_BITS) - 1)).astype(np.int64)
    n = len(codes) - PHRASE + 1
    phrases = np.zeros(n, np.int64)
    letters = np.zeros(n, np.int64)
    for j in range(PHRASE):
        phrases = phrases << CODE_BITS | codes[j:j + n]
        letters += lengths[j:j + n]
    # Long words are rare, so the phrase with most letters marks the window.
    # The lowest four bits keep the place, which a window of ten phrases fits.
    place = np.arange(n)
    mixed = phrases.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    best = (np.minimum(letters, 63).astype(np.uint64) << np.uint64(58)
            | mixed >> np.uint64(10) << np.uint64(4) | (place & 15).astype(np.uint64))
    known, width = 1, WINDOW - PHRASE + 1
    while known < width:
        step = min(known, width - known)
        best = np.maximum(best[:-step], best[step:])
        known += step
    first = place[:len(best)]
    return phrases, first + ((best & np.uint64(15)).astype(np.int64) - first & 15)


def window_hashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.zeros(len(starts), np.uint64)
    for j in range(WINDOW):
        out = (out ^ hashes[starts + j]) * np.uint64(0xC2B2AE3D27D4EB4F)
        out ^= out >> np.uint64(29)
    return out


def packed_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of documents in ascending order of id, with their texts compressed together.

    Of equal texts in a group only the first stays; the others are known as copies.
    """
    first = TaskContext.get().partitionId() << 32
    packer = zstandard.ZstdCompressor(level=1)
    n = 0
    for batch in batches:
        rows: dict[bytes, int] = {}
        for doc_id, text in sorted(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
            rows.setdefault(text, doc_id)
        part, size = [], 0
        for i, text in enumerate(rows, 1):
            part.append(text)
            size += len(text)
            if i == len(rows) or size >= GROUP_BYTES:
                ids = np.array([rows[t] for t in part], np.int64)
                ends = np.cumsum([len(t) for t in part], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([first + n]), pa.array([size]), pa.array([ids.tobytes()]), pa.array([ends.tobytes()]),
                     pa.array([packer.compress(b"".join(part))])], names=["part", "size", "ids", "ends", "texts"])
                part, size, n = [], 0, n + 1


def documents(ids: bytes, ends: bytes, texts: bytes) -> Iterator[tuple[int, bytes]]:
    """The documents of a packed group."""
    whole, start = zstandard.ZstdDecompressor().decompress(texts), 0
    for doc_id, end in zip(np.frombuffer(ids, np.int64).tolist(), np.frombuffer(ends, np.int64).tolist()):
        yield doc_id, whole[start:end]
        start = end


def slices(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """``values`` as one binary value for each slice that starts at ``firsts``."""
    offsets = np.r_[firsts, len(values)].astype(np.int32) * np.int32(values.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def heads(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, np.int64)


def group_markers(batches: Iterator[pa.RecordBatch], shares: int) -> Iterator[pa.RecordBatch]:
    """The markers of every group, dealt to ``shares``.

    A marker comes with 48 bits of a hash of the text that has it: 16 below
    its own 48 bits in ``markers``, 32 in ``owners``.  It comes twice if
    different texts of the group have it.
    """
    for batch in batches:
        for part, ids, ends, texts in zip(*(c.to_pylist() for c in batch.columns)):
            markers, owners = [], []
            for _, text in documents(ids, ends, texts):
                hashes, lengths = hashed_words(text)
                if len(hashes) >= WINDOW:
                    phrases, places = window_markers(hashes, lengths)
                    own = np.unique(phrases[places])
                    markers.append(own.astype(np.uint64))
                    owners.append(np.full(len(own), xxhash.xxh3_64_intdigest(text), np.uint64))
            if not markers:
                continue
            marker, owner = np.concatenate(markers), np.concatenate(owners)
            order = np.argsort(marker, kind="stable")
            marker, owner = marker[order], owner[order]
            first = heads(marker)
            last = np.r_[first[1:], len(marker)] - 1
            chosen = np.r_[first, last[last > first]]
            marker, owner = marker[chosen], owner[chosen]
            share = ((marker * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) % np.uint64(shares)).astype(np.int64)
            order = np.argsort(share, kind="stable")
            share, marker, owner = share[order], marker[order], owner[order]
            first = heads(share)
            yield pa.RecordBatch.from_arrays(
                [pa.array(share[first]), pa.array(np.full(len(first), part)),
                 slices(marker << np.uint64(16) | owner >> np.uint64(48), first), slices(owner.astype(np.uint32), first)],
                names=["share", "part", "markers", "owners"])


def confirmed_names(share: pa.Table) -> pa.Table:
    """For each group the names of those of its markers that two different texts have."""
    marked, owner = joined(share["markers"], np.uint64), joined(share["owners"], np.uint32)
    counts = [len(m) // 8 for m in share["markers"].to_pylist()]
    part = np.repeat(share["part"].to_numpy(), counts)
    order = np.argsort(marked, kind="stable")
    marked, owner, part = marked[order], owner[order], part[order]
    marker = marked >> np.uint64(16)
    first = heads(marker)
    last = np.r_[first[1:], len(marker)] - 1
    recurs = (marked[first] != marked[last]) | (np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first))
    kept = np.repeat(recurs, last - first + 1)
    part, named = part[kept], names(marker[kept])
    order = np.argsort(part, kind="stable")
    part, named = part[order], named[order]
    first = heads(part)
    return pa.table({"part": part[first], "names": slices(named, first)})


def names(phrases: np.ndarray) -> np.ndarray:
    """A 30-bit name of each phrase code."""
    return (phrases.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - 6 * NAME_CHARS)).astype(np.uint32)


def spelled(named: np.ndarray) -> str:
    """Names as text.  First characters have an alphabet of their own, so matches never straddle names."""
    out = np.empty((len(named), NAME_CHARS), np.uint8)
    for j in range(NAME_CHARS):
        out[:, j] = (named >> np.uint32(6 * j) & np.uint32(63)) + (0x30 if j == 0 else 0x80)
    return out.tobytes().decode("latin-1")


def compiled(named: np.ndarray) -> ahocorasick.Automaton:
    """The automaton of marker names."""
    line = spelled(np.unique(named))
    machine = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for i in range(0, len(line), NAME_CHARS):
        machine.add_word(line[i:i + NAME_CHARS])
    machine.make_automaton()
    return machine


def located_windows(phrases: np.ndarray, places: np.ndarray, machine: ahocorasick.Automaton) -> np.ndarray:
    """Starts of the windows whose marker the automaton finds."""
    changes = np.r_[True, places[1:] != places[:-1]]
    line = spelled(names(phrases[places[changes]]))
    ends = np.fromiter((end for end, _ in machine.iter(line)), np.int64)
    confirmed = np.zeros(len(line) // NAME_CHARS, bool)
    confirmed[ends // NAME_CHARS] = True
    return np.flatnonzero(confirmed[np.cumsum(changes) - 1])


def located_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of located windows: ``window`` (hash), doc_id, first and end (window starts), and ``known``.

    ``known`` runs already met a smaller document in their group and need no
    hash.  Others are one window, or several equal ones in a row.
    """
    for batch in batches:
        for i in range(batch.num_rows):
            ids, ends, texts, named = (c[i].as_py() for c in batch.columns)
            machine = compiled(np.frombuffer(b"".join(named), np.uint32))
            parts = []
            for doc_id, text in documents(ids, ends, texts):
                hashes, lengths = hashed_words(text)
                if len(hashes) >= WINDOW:
                    starts = located_windows(*window_markers(hashes, lengths), machine)
                    if len(starts):
                        parts.append((window_hashes(hashes, starts), np.full(len(starts), doc_id), starts))
            if parts:
                yield runs(*(np.concatenate(x) for x in zip(*parts)))


def runs(window: np.ndarray, owner: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """The located windows of a group, in ascending order of document and start, as runs."""
    order = np.argsort(window, kind="stable")
    new = np.r_[True, window[order][1:] != window[order][:-1]]
    first_owner = np.empty_like(owner)
    first_owner[order] = owner[order][new][np.cumsum(new) - 1]
    known = owner > first_owner
    # A row continues the one before if it is the next window of the same
    # document and either both are known or both are the same window.
    joins = (owner[1:] == owner[:-1]) & (start[1:] == start[:-1] + 1) & (known[1:] == known[:-1]) & (
        known[1:] | (window[1:] == window[:-1]))
    first = np.flatnonzero(np.r_[True, ~joins])
    last = np.r_[first[1:], len(start)] - 1
    hashes = np.where(known, np.uint64(0), window)[first].view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes), pa.array(owner[first]), pa.array(start[first].astype(np.int32)),
         pa.array((start[last] + 1).astype(np.int32)), pa.array(known[first])],
        names=["window", "doc_id", "first", "end", "known"])


def without_ranges(text: bytes, firsts, ends) -> tuple[str, int, int]:
    """``text`` without the words that windows starting in the ranges cover; words before and removed."""
    spans = [m.span() for m in WORD.finditer(text)]
    n_windows = len(spans) - WINDOW + 1
    if n_windows < 1:
        return text.decode("utf-8", "replace"), len(spans), 0
    depth = np.zeros(len(spans) + 1, np.int64)
    np.add.at(depth, np.asarray(firsts), 1)
    np.add.at(depth, np.minimum(ends, n_windows) + WINDOW - 1, -1)
    gone = np.cumsum(depth[:-1]) > 0
    kept, at = [], 0
    # Cut whole runs of words, each with the gap that follows it.
    edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
    for a, b in edges.reshape(-1, 2).tolist():
        kept.append(text[at:spans[a][0]])
        at = spans[b][0] if b < len(spans) else len(text)
    kept.append(text[at:])
    return b"".join(kept).decode("utf-8", "replace"), len(spans), int(gone.sum())


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
                            T.StructField("n_removed", T.LongType())]))
def cut_text(text: pd.Series, firsts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = [without_ranges(t, a, b) if a is not None and len(a) else (t.decode("utf-8", "replace"), len(t.split()), 0)
            for t, a, b in zip(text, firsts, ends)]
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def later_copies(texts: DataFrame) -> DataFrame:
    """Documents whose whole text an earlier document has: doc_id, first, end."""
    hashed = texts.select("doc_id", F.xxhash64("text").alias("h1"), F.xxhash64("text", F.lit(1)).alias("h2"))
    groups = hashed.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    return hashed.join(groups.where("owner < last"), ["h1", "h2"]).where("doc_id > owner").select(
        "doc_id", F.lit(0).alias("first"), F.lit((1 << 31) - 1).alias("end")).distinct()


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Per document the ranges of window starts (``firsts`` to ``ends``) that an earlier document has too."""
    spark = docs.sparkSession
    short_batches(spark)
    texts = docs.where("text IS NOT NULL AND doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    groups = written(texts.mapInArrow(
        packed_groups, "part bigint, size bigint, ids binary, ends binary, texts binary"), "document-groups")
    shares = (groups.agg(F.sum("size")).first()[0] or 0) // SHARE_BYTES + 1
    confirmed = groups.select("part", "ids", "ends", "texts").mapInArrow(
        lambda batches: group_markers(batches, shares), "share bigint, part bigint, markers binary, owners binary",
    ).groupBy("share").applyInArrow(confirmed_names, "part bigint, names binary")
    own = confirmed.groupBy("part").agg(F.collect_list("names").alias("names"))
    # Never a broadcast: both sides grow with the texts.
    located = written(groups.join(own.hint("merge"), "part").select("ids", "ends", "texts", "names").mapInArrow(
        located_runs, "window bigint, doc_id bigint, first int, end int, known boolean"), "located-windows")
    # A group asks once for a window, so the most frequent one has a row per group.
    owner = F.min("doc_id").over(Window.partitionBy("window"))
    later = located.where("NOT known").withColumn("owner", owner).where("doc_id > owner")
    columns = ["doc_id", "first", "end"]
    return located.where("known").select(*columns).union(later.select(*columns)).union(later_copies(texts)).groupBy(
        "doc_id").agg(F.collect_list("first").alias("firsts"), F.collect_list("end").alias("ends"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` cut, and the columns n_words (before) and n_removed."""
    rows = without(docs, "n_words", "n_removed", "_firsts", "_ends", "_cut")
    ranges = repeated_ranges(docs).select(
        F.col("doc_id").alias("_id"), F.col("firsts").alias("_firsts"), F.col("ends").alias("_ends"))
    joined = rows.join(ranges, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    cut = cut_text(F.coalesce("text", F.lit("")).cast("binary"), "_firsts", "_ends")
    out = joined.withColumn("_cut", cut)
    text: Column = F.when(F.col("text").isNull(), F.lit(None)).otherwise(F.col("_cut.text"))
    return out.withColumn("text", text).select(*rows.columns, "_cut.n_words", "_cut.n_removed")
