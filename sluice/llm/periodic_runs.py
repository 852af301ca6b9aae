"""Finding and collapsing passages that repeat themselves with a fixed period.

A run is a longest stretch of words in which words ``period`` apart are
equal, with no smaller period, four periods long or more and at least
``LEAST_WORDS`` words.  Generated and scraped texts often fall into such
loops.

1. Every document is cut into overlapping tiles, longer ones for longer
   periods: one set of tiles per octave of periods from P to 2P (the octaves
   that fit into the shortest tiles share those).  Each tile is solved on its
   own.  A run covers at least two neighbouring stretches of P words whole,
   so equal hashes of such stretches find it; from their boundaries the
   length of the match on either side, the value of the Z-function there,
   gives its ends within the tile.
2. The fragments are shuffled by document and period and stitched where they
   overlap.
3. Runs whose stretch also has a smaller period are dropped, and each
   document is rewritten once.

Documents are told apart by a 128-bit hash of their text, so equal texts are
stitched once, and null or repeated ids do no harm.  Null texts stay null
and have no runs; so do empty ones.  An empty table stays empty.  An input
column named ``runs`` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.columns import without
from sluice.llm.repeated_passages import WORD, hashed_words
from sluice.llm.storage import short_batches, written

LEAST_WORDS = 6
LEAST_PERIODS = 4
# Words in the shortest tiles, which take all periods up to an eighth of that.
TILE = 1 << 15
ODD = np.uint64(0x9E3779B97F4A7C15)
RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))


def long_enough(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether words ``start`` to ``end`` make a run of this period."""
    return end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)


def inside(start: np.ndarray, end: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which stretches lie within one of ``others`` (rows of start, end)."""
    if not len(others):
        return np.zeros(len(start), bool)
    others = others[np.argsort(others[:, 0], kind="stable")]
    furthest = np.maximum.accumulate(others[:, 1])
    before = np.searchsorted(others[:, 0], start, "right") - 1
    return (before >= 0) & (furthest[before] >= end)


def match_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many words at the start of both are equal."""
    n = min(len(a), len(b))
    apart = np.flatnonzero(a[:n] != b[:n])
    return int(apart[0]) if len(apart) else n


def tiles(n: int) -> Iterator[tuple[int, int, int, int]]:
    """Tiles of a text of ``n`` words: lowest and highest P of their octaves, first word, end.

    A tile reaches beyond the words it stands for by as much as a run needs
    to be seen whole around any of them.
    """
    low, high = 1, TILE // 8
    while LEAST_PERIODS * low <= n:
        for first in range(0, n, 8 * high):
            yield low, high, max(first - high, 0), min(first + 13 * high, n)
        low, high = 2 * high, 2 * high


def fragments(words: np.ndarray) -> np.ndarray:
    """Rows of period, start, end: where words one period apart are equal, tile by tile.

    ``end`` is that of the run, one period after the last such pair starts.
    """
    found = [np.zeros((0, 3), np.int64)]
    for low, high, first, end in tiles(len(words)):
        tile, size = words[first:end], 1
        hashes = tile
        while size <= high and LEAST_PERIODS * size <= len(tile):
            if size >= low:
                own = solved(tile, hashes, size)
                own[:, 1:] += first
                # Stretches cut off by the tile may go on in the next one.
                whole = long_enough(own[:, 1], own[:, 2], own[:, 0])
                cut = ((own[:, 1] == first) & (first > 0)) | ((own[:, 2] == end) & (end < len(words)))
                own = own[whole | cut]
                if len(own):
                    found.append(own[~inside(own[:, 1], own[:, 2], np.concatenate(found)[:, 1:])])
            hashes = hashes[:-size] * ODD + hashes[size:]
            hashes ^= hashes >> np.uint64(32)
            size *= 2
    return np.concatenate(found)


def solved(words: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """Fragments of a tile with periods from ``size`` to twice that; ``hashes`` are those of ``size`` words from each."""
    count = -(-len(hashes) // size)
    padded = np.zeros((count + 1) * size, np.uint64)
    padded[:len(hashes)] = hashes
    # Row k, column j: do the words from k * size repeat after size + j?
    equal = hashes[::size, None] == padded[size:].reshape(count, size)
    both = equal[1:] & equal[:-1]
    if not both.any():
        return np.zeros((0, 3), np.int64)
    column, row = np.nonzero(both.T)
    breaks = np.flatnonzero((np.diff(column) != 0) | (np.diff(row) != 1))
    firsts, lasts = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(row) - 1]])
    out = []
    for period, start, end in zip((column[firsts] + size).tolist(), (row[firsts] * size).tolist(),
                                  ((row[lasts] + 2) * size).tolist()):
        end += match_length(words[end:end + size], words[end + period:end + period + size])
        back = max(start - size, 0)
        start -= match_length(words[back:start][::-1], words[back + period:start + period][::-1])
        out.append((period, start, end + period))
    return np.array(out, np.int64)


def found_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, found = [], []
        for i, text in enumerate(batch.column(2).to_pylist()):
            own = fragments(hashed_words(text)[0])
            if len(own):
                found.append(own)
                names.append(np.full(len(own), i))
        if found:
            rows, at = np.concatenate(found), pa.array(np.concatenate(names))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), *(pa.array(rows[:, i]) for i in range(3))],
                names=["t0", "t1", "period", "start", "end"])


def stitched(found: DataFrame) -> DataFrame:
    """Fragments of one text and period joined where they overlap by a period or more."""
    key = ["t0", "t1", "period"]
    order = Window.partitionBy(*key).orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") + F.col("period") > reach, F.lit(True)).cast("int")
    parts = found.distinct().withColumn("opens", opens).withColumn("run", F.sum("opens").over(order))
    return parts.groupBy(*key, "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Rows of period, start, end that are runs and have no smaller period, by start and period."""
    runs = runs[long_enough(runs[:, 1], runs[:, 2], runs[:, 0])]
    octave = np.frexp(runs[:, 0])[1]
    kept = np.zeros((0, 3), np.int64)
    for o in np.unique(octave):  # a multiple of a period is never in its octave
        own = runs[octave == o]
        kept = np.concatenate([kept, own[~inside(own[:, 1], own[:, 2], kept[:, 1:])]])
    return kept[np.lexsort((kept[:, 0], kept[:, 1]))]


def without_repeats(text: bytes, runs: np.ndarray) -> str:
    """``text`` with only the first period of each run; a word goes with the gap after it."""
    starts = [m.start() for m in WORD.finditer(text)]
    depth = np.zeros(len(starts) + 1, np.int64)
    np.add.at(depth, runs[:, 1] + runs[:, 0], 1)
    np.add.at(depth, runs[:, 2], -1)
    gone = np.cumsum(depth[:-1]) > 0
    edges = [0, *starts[1:], len(text)]
    return b"".join(text[edges[i]:edges[i + 1]] for i in np.flatnonzero(~gone).tolist()).decode("utf-8", "replace")


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("runs", RUNS)]))
def collapsed(text: pd.Series, found: pd.Series) -> pd.DataFrame:
    rows = []
    for t, own in zip(text, found):
        if t is None or own is None:
            rows.append((None, None))
            continue
        runs = smallest_periods(np.array([(r["period"], r["start"], r["end"]) for r in own], np.int64))
        listed = [{"start": s, "length": e - s, "period": p} for p, s, e in runs.tolist()]
        rows.append((without_repeats(t, runs), listed))
    return pd.DataFrame(rows, columns=["text", "runs"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first period of each run left in ``text``, and ``runs``: start, length, period in words."""
    short_batches(docs.sparkSession)
    name = [F.xxhash64("text"), F.xxhash64("text", F.lit(1))]
    texts = docs.where("text IS NOT NULL").select(*name, F.col("text").cast("binary"))
    found = texts.mapInArrow(found_fragments, "t0 bigint, t1 bigint, period bigint, start bigint, end bigint")
    runs = written(stitched(found).groupBy(F.col("t0").alias("_t0"), F.col("t1").alias("_t1")).agg(
        F.collect_list(F.struct("period", "start", "end")).alias("_found")), "periodic-runs")
    rows = without(docs, "runs", "_t0", "_t1", "_found", "_cut")
    # A merge join costs the same share of the input at every size; one copied text may be split over tasks.
    joined = rows.join(runs.hint("merge"), (name[0] == F.col("_t0")) & (name[1] == F.col("_t1")), "left")
    has_runs = F.col("_found").isNotNull()
    cut = joined.withColumn("_cut", collapsed(F.when(has_runs, F.col("text").cast("binary")), "_found"))
    return cut.withColumns({"text": F.when(has_runs, F.col("_cut.text")).otherwise(F.col("text")),
                            "runs": F.coalesce("_cut.runs", F.array().cast(RUNS))}).select(*rows.columns, "runs")
