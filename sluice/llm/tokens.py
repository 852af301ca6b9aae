"""Byte-level BPE encoding and decoding.

Texts are encoded with the ``tiktoken`` library from a local rank file.
The driver reads the file once and broadcasts its bytes, so executors need
neither the file nor a network.  A long text is first cut where the split
pattern always ends a match, which gives the same ids as encoding it whole
while each call stays short.  Ids are kept as bytes, four per id in
little-endian order: compact in Parquet, and hashable and sliceable with
Spark's own functions.

Null texts encode as empty ones.  Bytes that are not UTF-8 read as U+FFFD.
Empty texts give no ids.  Text that looks like a special token is ordinary
text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sluice.llm.storage import short_batches

# Pattern that splits a text into the pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts longer than this many characters are encoded in pieces.
PIECE_CHARS = 1 << 16

# A letter or digit followed by a space, line feed or common punctuation:
# every alternative of the split pattern ends a match between the two.
SAFE_CUT = re.compile(r"[^\W_][ \n.,;:!?。、，]")


def default_ranks(name: str) -> str:
    """Path of rank file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters, cut only at safe places."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size - 1)
        if cut is None:
            break
        yield text[start:cut.start() + 1]
        start = cut.start() + 1
    yield text[start:]


@lru_cache(maxsize=4)
def encoding(rank_file: bytes):
    """The tiktoken encoding of a rank file's content."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(enc, text: str) -> np.ndarray:
    ids = [i for piece in safe_pieces(text) for i in enc.encode_ordinary(piece)]
    return np.array(ids, dtype="<u4")


def broadcast_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file at a path the driver can read, shared with all executors."""
    short_batches(spark)
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(text: Column, ranks: Broadcast) -> Column:
    """The ids of ``text`` as bytes (four per id, little-endian)."""

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        enc = encoding(ranks.value)
        return texts.map(lambda raw: token_ids(enc, raw.decode("utf-8", "replace")).tobytes())

    return encoded(F.coalesce(text, F.lit("")).cast("binary"))


def decode(ids: Column, ranks: Broadcast) -> Column:
    """The raw bytes that ``ids`` (as ``encode`` returns them) stand for."""

    @F.pandas_udf("binary")
    def decoded(rows: pd.Series) -> pd.Series:
        enc = encoding(ranks.value)
        return rows.map(lambda raw: enc.decode_bytes(np.frombuffer(raw, "<u4").tolist()))

    return decoded(F.coalesce(ids, F.lit(b"")))


def token_count(ids: Column) -> Column:
    return F.shiftright(F.octet_length(ids), 2).cast("bigint")
