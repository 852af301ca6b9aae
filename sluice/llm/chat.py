"""Chat formatting with collapse of cumulative snapshots.

Chat services often log a conversation again after every turn, so a log
holds many conversations that are only the beginning of a longer one.  Each
conversation gets a rolling hash per turn over all turns so far.  A
conversation whose last hash is also an inner hash of another one is a
prefix of it; an anti-join drops these, and equal conversations keep the
smallest id.  Only the rest are rendered.

Turns are ordered by turn number (null first), rows with the same number
by a hash of their content.  Exactly repeated rows count once.  Null roles
and texts read as empty.  Rows without a conversation id belong to none and
are left out.  An empty table gives no conversations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around each turn; the role follows ``turn_start``."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"

    def render(self, role: Column, text: Column) -> Column:
        """One turn; marks that occur inside a message are broken up by a space."""
        for mark in (self.turn_start, self.turn_end):
            text = F.replace(text, F.lit(mark), F.lit(f"{mark[:1]} {mark[1:]}"))
        return F.concat(F.lit(self.turn_start), role, F.lit("\n"), text, F.lit(f"{self.turn_end}\n"))


def cleaned(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.xxhash64(role, text).alias("content"), role.alias("role"),
                        text.alias("text"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per turn of each conversation, two 64-bit hashes of the turns up to it."""
    rows = cleaned(turns).select("conv_id", "turn", "content", F.xxhash64("text", "role").alias("check")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "content")
    sofar = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.withColumn("n_turns", F.row_number().over(order))
    return numbered.select(
        "conv_id", "n_turns",
        F.expr("bit_xor(xxhash64(n_turns, content))").over(sofar).alias("h1"),
        F.expr("bit_xor(xxhash64(check, n_turns))").over(sofar).alias("h2"),
        (F.lead("n_turns").over(order).isNull()).alias("is_last"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that are no prefix of another: conv_id, n_turns, n_copies."""
    hashes = prefix_hashes(turns)
    key = ["n_turns", "h1", "h2"]
    whole = hashes.where("is_last").groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    inner = hashes.where("NOT is_last").select(*key).distinct()
    return whole.join(inner, key, "left_anti").select("conv_id", "n_turns", "n_copies")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, n_copies, text."""
    rows = cleaned(turns).join(maximal_conversations(turns), "conv_id")
    turn = F.struct("turn", "content", "role", "text")
    chats = rows.groupBy("conv_id").agg(
        F.first("n_turns").alias("n_turns"), F.first("n_copies").alias("n_copies"),
        F.sort_array(F.collect_set(turn)).alias("turns"))
    rendered = F.array_join(F.transform("turns", lambda t: template.render(t["role"], t["text"])), "")
    return chats.select("conv_id", "n_turns", "n_copies", rendered.alias("text"))
