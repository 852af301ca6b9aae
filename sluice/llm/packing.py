"""Packing documents into fixed-length training sequences: concatenate and cut.

The token ids of all documents, each followed by an end id, form one long
line that is cut every ``length`` ids.  Two passes find every document's
place on it.  The first tokenizes each partition once, keeps a running
count of ids within the partition and writes ids and counts to the shared
folder.  The second adds up the partition totals (one row per partition),
shifts each document by the total before its partition, and cuts it where
it crosses a multiple of ``length``.  Only the last sequence is short.

Null and empty texts still take one place, that of their end id.  Repeated
rows are packed as often as they occur.  An empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import written
from sluice.llm.tokens import encoding, token_count, token_ids

LENGTH = 2048
END_ID = 1


def tokenized_line(docs: DataFrame, ranks: Broadcast, specials: dict[str, int], end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ids, partition and place within the partition's line.

    ``specials`` maps strings that the tokenizer reads as one id wherever
    they occur in a text.
    """
    import re

    marks = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None
    end = np.array([end_id], "<u4").tobytes()

    def ids_of(enc, raw: bytes) -> bytes:
        text = raw.decode("utf-8", "replace")
        if marks is None or not marks.search(text):
            return token_ids(enc, text).tobytes() + end
        parts = (np.array([specials[p]], "<u4") if p in specials else token_ids(enc, p) for p in marks.split(text))
        return b"".join(p.tobytes() for p in parts) + end

    def line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, part, place = encoding(ranks.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = [ids_of(enc, raw.as_py()) for raw in rows.column(1)]
                ends = place + np.cumsum([len(x) // 4 for x in ids])
                starts = np.concatenate([[place], ends[:-1]])
                place = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(ids, pa.binary())], names=["doc_id", "part", "place", "ids"])

    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                         F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return source.mapInArrow(line, "doc_id bigint, part int, place bigint, ids binary")


def pack(docs: DataFrame, ranks: Broadcast, specials: dict[str, int] | None = None, length: int = LENGTH,
         end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies and its ids as bytes.

    Columns: doc_id, start (ids of the document before the piece), length,
    ids, doc_tokens, sequence_id, offset (place within the sequence).
    """
    line = written(tokenized_line(docs, ranks, specials or {}, end_id, id_col, text_col), "token-line")
    totals = line.groupBy("part").agg(F.sum(token_count(F.col("ids"))).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the input, so one task and a broadcast do.
    shifts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shift"))
    placed = line.join(F.broadcast(shifts), "part").select(
        "doc_id", "ids", token_count(F.col("ids")).alias("doc_tokens"), (F.col("shift") + F.col("place")).alias("at"))
    first = F.floor(F.col("at") / length)
    last = F.floor((F.col("at") + F.col("doc_tokens") - 1) / length)
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    start = F.greatest(F.col("sequence_id") * length - F.col("at"), F.lit(0))
    end = F.least((F.col("sequence_id") + 1) * length - F.col("at"), F.col("doc_tokens"))
    return cut.select(
        "doc_id", start.alias("start"), (end - start).alias("length"),
        F.substring("ids", (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"), "doc_tokens",
        "sequence_id", (F.col("at") + start - F.col("sequence_id") * length).alias("offset"))
