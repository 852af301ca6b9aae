"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters that separate words: space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD_GAPS = " \t\n\x0b\f\r"
WORD_GAP_PATTERN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of ``text`` as an array; empty for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WORD_GAPS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP_PATTERN))


def single_spaced(text: Column) -> Column:
    """The words of ``text`` joined by one space; empty for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WORD_GAPS))
    return F.regexp_replace(trimmed, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns an operator is about to add, in any letter case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
