"""Per-file operators over ``landed_files``: audit, dialect, headers, seasons.

These work on file metadata only (one row per listed file), so they never
touch the record table.  :func:`file_catalog` is the shared per-file view
that record-level operators join to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.csvtext import QUOTE, detect_delimiter, header_names, strip_bom


def file_status(on_disk, size_bytes):
    """'missing' when not on disk, 'empty' for zero bytes, else 'ok' (also for unknown size)."""
    return (
        F.when(~on_disk, F.lit("missing"))
        .when(size_bytes == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def season_from_name(file_name):
    """'20' followed by every ASCII digit of the name, as a 64-bit integer.

    Null when the name has no digit or the number does not fit 64 bits.
    """
    digits = F.regexp_replace(file_name, "[^0-9]", "")
    return F.when(digits != "", F.concat(F.lit("20"), digits).try_cast("bigint"))


def file_catalog(landed_files: DataFrame) -> DataFrame:
    """One row per listed file with its status, path, delimiter and header names.

    ``readable`` is true for files on disk whose size is not 0; ``names`` is
    the header split with the file's own delimiter (null without a header).
    """
    lf = landed_files
    delim = F.when(lf.header.isNotNull(), detect_delimiter(strip_bom(lf.header)))
    return (
        lf.select(
            "file_id", "folder", "file_name", "target_table", "on_disk", "size_bytes",
            "line_ending", "header", "landed_at",
        )
        .withColumn("path", F.concat_ws("/", "folder", "file_name"))
        .withColumn("status", file_status(F.col("on_disk"), F.col("size_bytes")))
        .withColumn("readable", F.col("on_disk") & F.coalesce(F.col("size_bytes") != 0, F.lit(True)))
        .withColumn("delimiter", delim)
        .withColumn("names", F.when(F.col("header").isNotNull(), header_names(F.col("header"), F.col("delimiter"))))
    )


def file_audit(landed_files: DataFrame) -> DataFrame:
    """Classify every listed file as ok, empty or missing, with its path and size."""
    return file_catalog(landed_files).select("file_id", "path", "size_bytes", "status")


def csv_dialect_scan(landed_files: DataFrame) -> DataFrame:
    """Delimiter and quote character of every file that has a header line."""
    return (
        file_catalog(landed_files)
        .where(F.col("header").isNotNull())
        .select("file_id", "delimiter", F.lit(QUOTE).alias("quote"))
    )


def csv_header_scan(landed_files: DataFrame) -> DataFrame:
    """Column names of every file with a header, one row per position (1-based)."""
    return (
        file_catalog(landed_files)
        .where(F.col("header").isNotNull())
        .select("file_id", F.posexplode("names").alias("pos", "column_name"))
        .select("file_id", (F.col("pos") + 1).cast("int").alias("position"), "column_name")
    )


def header_groups(landed_files: DataFrame) -> DataFrame:
    """Readable-by-listing files grouped by delimiter and exact header names.

    Each group can be read with one scan; ``file_ids`` is sorted ascending.
    """
    return (
        file_catalog(landed_files)
        .where(F.col("header").isNotNull() & F.col("on_disk"))
        .groupBy("delimiter", F.col("names").alias("header"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sort_array(F.collect_list("file_id")).alias("file_ids"),
        )
    )


def folder_inventory(landed_files: DataFrame) -> DataFrame:
    """Per folder: files by status, bytes on disk and the span of arrival times."""
    status = file_status(F.col("on_disk"), F.col("size_bytes"))
    return landed_files.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(status == "ok").alias("ok_files"),
        F.count_if(status == "empty").alias("empty_files"),
        F.count_if(status == "missing").alias("missing_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.min("landed_at").cast("timestamp_ntz").alias("first_landed"),
        F.max("landed_at").cast("timestamp_ntz").alias("last_landed"),
    )


def period_from_filename(landed_files: DataFrame) -> DataFrame:
    """Season year of every listed file from the digits in its name."""
    return landed_files.select("file_id", "file_name", season_from_name(F.col("file_name")).alias("fifa_year"))
