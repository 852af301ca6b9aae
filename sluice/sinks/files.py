"""Write a table as a Parquet or CSV dataset and read it back unchanged."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

FORMATS = ("parquet", "csv")

# CSV options that round-trip text exactly: doubled quotes inside quoted
# fields, no trimming, null as an empty field, quoted newlines readable.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


class EmptyTableError(ValueError):
    pass


def normalize_format(fmt: str) -> str:
    f = fmt.strip().lower()
    if f not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; expected one of {FORMATS}")
    return f


def write_dataset(table: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the dataset at ``path`` with ``table``; an empty table is refused.

    The new content is written beside ``path`` and swapped in when complete,
    so a failed write leaves the old content in place.  The old content is
    kept as ``path.replaced-<id>``.
    """
    f = normalize_format(fmt)
    fresh = f"{path.rstrip('/')}.new-{uuid.uuid4().hex}"
    counted = Observation()
    rows = table.observe(counted, F.count(F.lit(1)).alias("rows"))
    if f == "parquet":
        rows.write.parquet(fresh)
    else:
        rows.write.options(**CSV_WRITE_OPTIONS).csv(fresh)
    if not counted.get["rows"]:
        raise EmptyTableError(f"refusing to replace {path} with an empty table")
    swap_in(table.sparkSession, fresh, path)
    return path


def swap_in(spark: SparkSession, fresh: str, path: str) -> None:
    """Move ``fresh`` to ``path``; what was there moves aside, and back if that fails."""
    target, new = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (path, fresh))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    aside = target.suffix(f".replaced-{uuid.uuid4().hex}")
    replaces = fs.exists(target)
    if replaces and not fs.rename(target, aside):
        raise OSError(f"cannot move {path} aside")
    if not fs.rename(new, target):
        if replaces:
            fs.rename(aside, target)
        raise OSError(f"cannot move {fresh} to {path}")


def read_dataset(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    f = normalize_format(fmt)
    if f == "parquet":
        return spark.read.schema(schema).parquet(path)
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
