"""Record-level parsing: split every landed record into fields.

Records are joined to the per-file catalog (broadcast after a size check,
see :mod:`sluice.functions.joins`) and split with the file's delimiter in
one projection.  There is one scan of the record table whatever the number
of files or distinct headers, and no shuffle on the file id alone, so a
single very large file is spread over as many tasks as its records fill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.csvtext import NULL_TOKENS, header_names, null_if_token, split_raw, unquote
from sluice.functions.joins import join_small
from sluice.operators.files import file_catalog


# Records whose fields one task splits and checks.
RECORDS_PER_TASK = 100_000


def tasks_for(records: DataFrame) -> int:
    return max(1, -(-records.count() // RECORDS_PER_TASK))


def spread(records: DataFrame) -> DataFrame:
    """``records`` dealt evenly over enough tasks.

    Splitting and checking fields takes far longer than reading, and a small
    part of a Parquet file can hold millions of records.
    """
    tasks = tasks_for(records)
    return records.repartition(tasks, "file_id", "record_no") if tasks > 1 else records


def parsed_records(file_records: DataFrame, files: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Non-blank records of ``files`` with their raw fields.

    ``files`` is a (filtered) :func:`file_catalog`; all of its columns are
    carried along; records of other files are dropped as they are read.  Adds ``raw`` (fields with quotes kept), ``n_fields`` and
    ``n_names`` (header width).  ``delimiter`` forces one delimiter for all
    files instead of each file's detected one; the records are then split
    before the join, so a filter on the field count never re-runs the split.
    """
    wanted = join_small(file_records.select("file_id", "record_no", "text"), files.select("file_id"), "file_id", "left_semi")
    recs = spread(wanted).where(F.col("text") != "")
    if delimiter is not None:
        recs = recs.withColumn("raw", split_raw(F.col("text"), delimiter))
        joined = join_small(recs, files, "file_id")
    else:
        joined = join_small(recs, files, "file_id")
        joined = joined.withColumn("raw", split_raw(F.col("text"), F.col("delimiter")))
    return joined.withColumn("n_fields", F.size("raw")).withColumn("n_names", F.size("names"))


def readable_with_header(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("readable") & F.col("header").isNotNull())


def headerless_as_comma(catalog: DataFrame) -> DataFrame:
    """Files without a header line read as comma-separated, with no names."""
    return catalog.withColumns({
        "delimiter": F.coalesce("delimiter", F.lit(",")),
        "names": F.coalesce("names", F.array().cast("array<string>")),
    })


def csv_scan(landed_files: DataFrame, file_records: DataFrame) -> DataFrame:
    """One row per field of every non-blank record of every readable file.

    Positions run to the longer of the record and the header: surplus fields
    get a null ``column_name``, missing ones a null ``value``.  Fields and
    names are zipped and exploded together, so no exploded row carries the
    whole record.
    """
    files = headerless_as_comma(file_catalog(landed_files).where("readable")).select("file_id", "delimiter", "names")
    recs = parsed_records(file_records, files)
    width = F.greatest(F.col("n_fields"), F.col("n_names"))
    pad = F.lit(None).cast("string")
    zipped = (
        recs.withColumn("field", F.concat("raw", F.array_repeat(pad, width - F.col("n_fields"))))
        .withColumn("name", F.concat("names", F.array_repeat(pad, width - F.col("n_names"))))
        .select("file_id", "record_no", F.posexplode(F.arrays_zip("field", "name")).alias("pos", "z"))
    )
    return zipped.select(
        "file_id", "record_no", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("z.name").alias("column_name"),
        null_if_token(unquote(F.col("z.field"))).alias("value"),
    )


def raw_field_texts(landed_files: DataFrame, file_records: DataFrame) -> DataFrame:
    """Fields within the header with their text before missing-value mapping."""
    files = readable_with_header(file_catalog(landed_files)).select("file_id", "delimiter", "names")
    recs = parsed_records(file_records, files)
    width = F.least(F.col("n_fields"), F.col("n_names"))
    zipped = (
        recs.withColumn("field", F.slice("raw", 1, width)).withColumn("name", F.slice("names", 1, width))
        .select("file_id", "record_no", F.posexplode(F.arrays_zip("field", "name")).alias("pos", "z"))
    )
    return zipped.select(
        "file_id", "record_no", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("z.name").alias("column_name"), unquote(F.col("z.field")).alias("text"),
    )


def null_token_census(landed_files: DataFrame, file_records: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """How often each missing-value token occurs, per file column (exact text match)."""
    fields = raw_field_texts(landed_files, file_records)
    return (
        fields.where(F.col("text").isin(list(tokens)))
        .groupBy("file_id", "position", "column_name", F.col("text").alias("token"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


SNAPSHOT_PREFIX = "raw/players/"


def snapshot_files(catalog: DataFrame, prefix: str = SNAPSHOT_PREFIX, extension: str = ".csv") -> DataFrame:
    """Catalog rows of snapshot files: under ``prefix``, on disk, named ``*<extension>``."""
    return catalog.where(
        F.col("folder").startswith(prefix) & F.col("on_disk") & F.col("file_name").endswith(extension)
    )


def csv_folder_scan(landed_files: DataFrame, file_records: DataFrame,
                    prefix: str = SNAPSHOT_PREFIX, extension: str = ".csv") -> DataFrame:
    """Every record of every CSV file of the snapshot folders, read comma-separated.

    Raises when a snapshot folder holds no CSV file with content.
    """
    catalog = file_catalog(landed_files)
    folders = catalog.where(F.col("folder").startswith(prefix)).select("folder").distinct()
    files = snapshot_files(catalog, prefix, extension).where(F.col("size_bytes") > 0)
    files = files.withColumn("names", F.when(F.col("header").isNotNull(), header_names(F.col("header"), ",")))
    empty = folders.join(files.select("folder").distinct(), "folder", "left_anti").agg(
        F.count(F.lit(1)).alias("n"), F.min("folder").alias("first")).first()
    if empty.n:
        raise FileNotFoundError(f"no CSV files in {empty.n} folder(s), the first is {empty.first}")
    recs = parsed_records(file_records, files.select("file_id", "folder", "file_name", "names"), delimiter=",")
    return recs.select(
        "file_id", "folder", "file_name", "record_no",
        F.col("names").alias("header"),
        F.transform("raw", lambda f: null_if_token(unquote(f))).alias("fields"),
    )

