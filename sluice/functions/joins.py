"""Joins of a large record table with per-file metadata.

Per-file metadata grows with the number of files, not records, and is
usually tiny.  It is broadcast only after its size in bytes has been
measured; beyond the bound the join is left to the planner, which shuffles
both sides on the key and, with adaptive execution, splits the partitions
of very large files (skew join) instead of giving one task a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest metadata table (as JSON text) that is broadcast.
MAX_BROADCAST_BYTES = 64 << 20


def checked_broadcast(small: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``small`` with a broadcast hint if it has at most ``max_bytes``."""
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(small) if size <= max_bytes else small


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    return big.join(checked_broadcast(small, max_bytes), on, how)
