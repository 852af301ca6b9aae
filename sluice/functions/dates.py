"""Dates as people write them: any usual order, month names, times and UTC offsets.

One pattern recognizes every form and lays its parts out in fixed places, so
a value is matched once and never handed to a parser of its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december")
_GAP = "(?:, |[-/. ])"
_NAME = "(" + "|".join(f"{m[:3]}(?:{m[3:]})?" if m[3:] else m for m in MONTHS) + ")"
_YEAR, _SHORT = "([0-9]{4})", "([0-9]{1,2})"
_TIME = r"(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9](?:\.[0-9]{1,6})?))?(Z|[+-][0-9]{2}:[0-5][0-9])?)?"
# Groups 1-3: year, month, day.  4-6: two numbers, year.  7-9: day, name, year.  10-12: name, day, year.
# 13-16: hour, minute, second, offset.
WRITTEN_DATE = "(?i)^(?:" + "|".join(_GAP.join(parts) for parts in (
    (_YEAR, _SHORT, _SHORT), (_SHORT, _SHORT, _YEAR), (_SHORT, _NAME, _YEAR), (_NAME, _SHORT, _YEAR))) + ")" + _TIME + r"\z"
_LAID_OUT = "$1$6$9$12|$2|$3|$4|$5|$8$10|$7$11|$13|$14|$15|$16"


def date_parts(value: Column) -> Column:
    """The parts of a written date as an array of texts, empty where absent; null for anything else."""
    text = F.btrim(value)
    return F.when(text.rlike(WRITTEN_DATE), F.split(F.regexp_replace(text, WRITTEN_DATE, _LAID_OUT), r"\|"))


def written_timestamp(parts: Column, month_first: bool) -> Column:
    """Timestamp of ``date_parts``, in UTC if there is an offset; null if there is no such date.

    ``month_first`` tells how to read two numbers before the year.
    """
    def part(i: int) -> Column:
        return F.nullif(F.get(parts, i), F.lit(""))

    first, second = (part(3), part(4)) if month_first else (part(4), part(3))
    name = month_number(part(5)).cast("string")
    month, day = F.coalesce(part(1), name, first), F.coalesce(part(2), part(6), second)
    second_of = F.coalesce(part(9), F.lit("0")).cast("decimal(8,6)")
    stamp = F.try_make_timestamp_ntz(part(0).cast("int"), month.cast("int"), day.cast("int"),
                                     F.coalesce(part(7), F.lit("0")).cast("int"), F.coalesce(part(8), F.lit("0")).cast("int"),
                                     second_of)
    offset = F.coalesce(F.when(part(10).rlike("^[+-]"), part(10)), F.lit("+00:00"))
    minutes = F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int")
    signed = F.when(offset.startswith("-"), -minutes).otherwise(minutes)
    return stamp - F.make_dt_interval(F.lit(0), F.lit(0), signed, F.lit(0).cast("decimal(18,6)"))


def month_number(name: Column) -> Column:
    """1 to 12 for an English month name, full or of three letters."""
    return (F.array_position(F.array(*[F.lit(m[:3]) for m in MONTHS]), F.lower(F.substring(name, 1, 3)))).cast("int")
