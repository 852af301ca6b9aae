"""Type rules for text values: which type a value fits and its typed form.

The rules are strict patterns, not Spark's lenient casts (which trim spaces,
accept ``1d`` as a double or ``y`` as a boolean and drop UTC offsets):

* ``long``: optional sign and ASCII digits, within 64 bits (``007`` is 7);
* ``double``: optional sign, digits with an optional fraction, optional
  exponent;
* ``boolean``: ``true`` or ``false`` in any case;
* ``timestamp``: one of :data:`TIMESTAMP_LAYOUTS`, valid calendar values only;
* ``string``: anything.

All functions return built-in Column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Type names in the order inference tries them.
TYPE_ORDER = ("long", "double", "boolean", "timestamp", "string")

SPARK_TYPES = {
    "long": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampNTZType(),
    "string": T.StringType(),
}

LONG_RE = r"^[+-]?[0-9]+\z"
DOUBLE_RE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
BOOLEAN_RE = r"(?i)^(true|false)\z"

_HMS = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"


@dataclass(frozen=True)
class Layout:
    """A timestamp layout: its name, a full-match regex, and where year,
    month, day, hour, minute, second and fraction sit among the value's
    digit groups (-1 = absent)."""

    name: str
    regex: str
    parts: tuple[int, int, int, int, int, int, int]


# Timestamp layouts in the order they are tried.
TIMESTAMP_LAYOUTS = (
    Layout("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", (0, 1, 2, -1, -1, -1, -1)),
    Layout("yyyy-MM-dd HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} " + _HMS + r"\z", (0, 1, 2, 3, 4, 5, 6)),
    Layout("yyyy-MM-ddTHH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T" + _HMS + r"\z", (0, 1, 2, 3, 4, 5, 6)),
    Layout("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", (2, 0, 1, -1, -1, -1, -1)),
    Layout("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", (2, 1, 0, -1, -1, -1, -1)),
    Layout("yyyy/M/d", r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z", (0, 1, 2, -1, -1, -1, -1)),
)

# The first three, which Spark's cast reads as they are.
ISO_LAYOUTS = TIMESTAMP_LAYOUTS[:3]
ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]" + _HMS + r")?\z"


def parse_layout(v: Column, layout: Layout) -> Column:
    """Timestamp (without time zone) of ``v`` read with ``layout``; null if it does not fit.

    The regex checks the shape.  ISO texts are cast; of others the digit
    groups, extracted in one pass, give the fields.  Both reject impossible
    dates.
    """
    if layout in ISO_LAYOUTS:
        return F.when(v.rlike(layout.regex), v.try_cast("timestamp_ntz"))
    y, mo, d, h, mi, s, frac = layout.parts
    digits = F.regexp_extract_all(v, F.lit("[0-9]+"), 0)

    def part(i: int) -> Column:
        return F.get(digits, i).cast("int")

    if h >= 0:
        fraction = F.coalesce(F.get(digits, frac), F.lit("0"))
        sec = F.concat(F.get(digits, s), F.lit("."), fraction).cast("decimal(8,6)")
        hour, minute = part(h), part(mi)
    else:
        sec, hour, minute = F.lit(0).cast("decimal(8,6)"), F.lit(0), F.lit(0)
    ts = F.try_make_timestamp_ntz(part(y), part(mo), part(d), hour, minute, sec)
    return F.when(v.rlike(layout.regex), ts)


def fits_layout(v: Column, layout: Layout) -> Column:
    return parse_layout(v, layout).isNotNull()


def fits_long(v: Column) -> Column:
    return v.rlike(LONG_RE) & v.try_cast("bigint").isNotNull()


def fits_double(v: Column) -> Column:
    return v.rlike(DOUBLE_RE)


def fits_boolean(v: Column) -> Column:
    return v.rlike(BOOLEAN_RE)


def parse_timestamp(v: Column) -> Column:
    """Timestamp by the first layout that fits, else null."""
    others = [parse_layout(v, lay) for lay in TIMESTAMP_LAYOUTS if lay not in ISO_LAYOUTS]
    return F.when(v.rlike(ISO_RE), v.try_cast("timestamp_ntz")).otherwise(F.coalesce(*others))


def fits(v: Column, type_name: str) -> Column:
    """True when the non-null text ``v`` fits ``type_name``."""
    if type_name == "long":
        return fits_long(v)
    if type_name == "double":
        return fits_double(v)
    if type_name == "boolean":
        return fits_boolean(v)
    if type_name == "timestamp":
        return parse_timestamp(v).isNotNull()
    if type_name == "string":
        return F.lit(True)
    raise ValueError(f"unknown type {type_name!r}")


def convert(v: Column, type_name: str) -> Column:
    """Typed value of text ``v`` for ``type_name``; null when it does not fit."""
    if type_name == "long":
        return F.when(v.rlike(LONG_RE), v.try_cast("bigint"))
    if type_name == "double":
        return F.when(fits_double(v), v.try_cast("double"))
    if type_name == "boolean":
        return F.when(fits_boolean(v), F.lower(v) == "true")
    if type_name == "timestamp":
        return parse_timestamp(v)
    if type_name == "string":
        return v
    raise ValueError(f"unknown type {type_name!r}")
