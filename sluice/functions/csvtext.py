"""Column expressions that parse CSV text held in DataFrame columns.

Every function here returns a ``pyspark.sql.Column`` built from built-in
functions, so parsing runs inside the JVM (whole-stage codegen where Spark
supports it) and never row by row in Python.

A record is split into its *raw* fields with one regular expression per
delimiter; quoted fields keep their quotes in the raw array so that the
array can be carried cheaply and only the fields actually used get
unquoted (:func:`unquote`) and null-mapped (:func:`null_if_token`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The delimiters a landed file may use, in tie-break order.
DELIMITERS = (",", "\t", ";", "|")

QUOTE = '"'

# Field texts read as a missing value (exact, case-sensitive match): the
# empty string and the default missing-value markers of common CSV readers.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

BOM = "\ufeff"


def _java_class_char(delim: str) -> str:
    return "\\t" if delim == "\t" else "\\" + delim


def field_pattern(delim: str, quote: str = QUOTE) -> str:
    """Java regex matching one field preceded by ``delim``.

    Applied to ``delim + record`` every match consumes its leading delimiter,
    so empty fields (including a trailing one) are found exactly once.  A
    field starting with a quote runs to its closing quote and on to the next
    delimiter; without a closing quote the text up to the next delimiter is
    taken literally.  Possessive quantifiers keep matching linear.
    """
    d = _java_class_char(delim)
    q = quote
    return f'(?s){d}({q}(?:[^{q}]|{q}{q})*+{q}[^{d}]*+|[^{d}]*+)'


def field_count(text: Column, delim: str, quote: str = QUOTE) -> Column:
    """How many fields a record has under one delimiter and quote character."""
    return F.regexp_count(F.concat(F.lit(delim), text), F.lit(field_pattern(delim, quote)))


def split_raw(text: Column, delimiter: Column | str) -> Column:
    """Split a record into its raw fields (quotes kept) for a per-row delimiter."""
    if isinstance(delimiter, str):
        return F.regexp_extract_all(
            F.concat(F.lit(delimiter), text), F.lit(field_pattern(delimiter)), 1
        )
    expr = None
    for d in DELIMITERS:
        branch = F.regexp_extract_all(F.concat(F.lit(d), text), F.lit(field_pattern(d)), 1)
        expr = F.when(delimiter == d, branch) if expr is None else expr.when(delimiter == d, branch)
    return expr


_QUOTED_FIELD = '(?s)^"(?:[^"]|"")*+"\\z'
_QUOTED_START = '(?s)^"((?:[^"]|"")*+)"(.+)\\z'


def unquote(raw: Column) -> Column:
    """Turn one raw field into its value: strip enclosing quotes, undouble inner ones.

    Text after the closing quote is kept behind the quoted part.  Most fields
    have no quote and are told by their first character, without a pattern.
    """
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(~raw.startswith(QUOTE), raw).when(
        raw.rlike(_QUOTED_FIELD), F.replace(inner, F.lit('""'), F.lit('"'))).when(
        raw.rlike(_QUOTED_START),
        F.concat(F.replace(F.regexp_extract(raw, _QUOTED_START, 1), F.lit('""'), F.lit('"')),
                 F.regexp_extract(raw, _QUOTED_START, 2)),
    ).otherwise(raw)


def null_if_token(value: Column, tokens=NULL_TOKENS) -> Column:
    """Null when the text equals one of the missing-value tokens."""
    return F.when(~value.isin(list(tokens)), value)


def field_value(raw_fields: Column, position: Column, tokens=NULL_TOKENS) -> Column:
    """Value of the field at a 1-based position; null beyond the record or for a token."""
    raw = F.get(raw_fields, position - 1)
    return null_if_token(unquote(raw), tokens)


def strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, "^" + BOM, "")


def detect_delimiter(header: Column) -> Column:
    """The candidate delimiter occurring most often outside double quotes.

    Ties go to the earlier candidate in :data:`DELIMITERS`; with none present
    the delimiter is a comma.
    """
    outside = F.regexp_replace(header, '(?s)"[^"]*("|\\z)', "")
    counts = [F.length(outside) - F.length(F.replace(outside, F.lit(d), F.lit(""))) for d in DELIMITERS]
    best = F.lit(DELIMITERS[0])
    best_n = F.lit(0)
    # Walk candidates in order; only a strictly larger count replaces the leader.
    for d, n in zip(DELIMITERS, counts):
        take = n > best_n
        best = F.when(take, F.lit(d)).otherwise(best)
        best_n = F.greatest(best_n, n)
    return best


def header_names(header: Column, delimiter: Column | str) -> Column:
    """Column names of a header line as written (BOM dropped, quotes removed)."""
    raw = split_raw(strip_bom(header), delimiter)
    return F.transform(raw, unquote)
