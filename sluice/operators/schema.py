"""Schema discovery: normalized names, inferred types, header checks.

Inference is one grouped aggregate of pattern matches: for every column
it counts the values and how many fit each type and each timestamp layout,
and picks the first type every value fits.  The aggregate is partial
(map-side), so a file of any size sends only a handful of counters per
task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import typing as ty
from sluice.functions.csvtext import null_if_token, unquote
from sluice.functions.dates import date_parts, written_timestamp
from sluice.functions.joins import join_small
from sluice.operators.files import csv_header_scan, file_catalog
from sluice.operators.records import parsed_records, readable_with_header
from sluice.session import checkpoint_root

# White space stripped from names: Unicode white space and the ASCII
# information separators, as str.strip() does.
_OUTER_SPACE = "(?U)^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+\\z"


def normalize_name(name: Column) -> Column:
    """Strip outer white space, lower-case, and turn each space into ``_``."""
    return F.replace(F.lower(F.regexp_replace(name, _OUTER_SPACE, "")), F.lit(" "), F.lit("_"))


def normalized_names(names: Column) -> Column:
    return F.transform(names, normalize_name)


def normalize_columns(landed_files: DataFrame) -> DataFrame:
    """Every header column with its normalized name and a within-file collision flag."""
    cols = csv_header_scan(landed_files).withColumn("normalized_name", normalize_name(F.col("column_name")))
    w = Window.partitionBy("file_id", "normalized_name")
    return cols.withColumn("collides", F.count(F.lit(1)).over(w) > 1)


# ---------------------------------------------------------------- inference

FILE_SLICES = 64


def fit_counters(value: Column) -> list[Column]:
    """Aggregates counting values and their fits to each type and layout.

    Every long also fits the number pattern, and nothing that fits it can be
    a boolean or a date, so the boolean and layout tests run only on the
    other values: the counts are the same with far fewer regex matches.
    """
    number = ty.fits_double(value)
    counters = [
        F.count(value).alias("n_values"),
        F.count_if(number & ty.fits_long(value)).alias("n_long"),
        F.count_if(number).alias("n_double"),
        F.count_if(F.when(~number, ty.fits_boolean(value)).otherwise(F.lit(False))).alias("n_boolean"),
    ]
    counters += [F.count_if(F.when(~number, ty.fits_layout(value, lay)).otherwise(F.lit(False))).alias(f"n_layout_{i}")
                 for i, lay in enumerate(ty.TIMESTAMP_LAYOUTS)]
    return counters


def layout_from_counters() -> Column:
    """The first layout every value fits, or null."""
    out = F.lit(None).cast("string")
    for i, lay in reversed(list(enumerate(ty.TIMESTAMP_LAYOUTS))):
        out = F.when(F.col(f"n_layout_{i}") == F.col("n_values"), F.lit(lay.name)).otherwise(out)
    return F.when(F.col("n_values") > 0, out)


def type_from_counters() -> Column:
    n = F.col("n_values")
    return (
        F.when(n == 0, F.lit("string"))
        .when(F.col("n_long") == n, F.lit("long"))
        .when(F.col("n_double") == n, F.lit("double"))
        .when(F.col("n_boolean") == n, F.lit("boolean"))
        .when(layout_from_counters().isNotNull(), F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )


def header_columns(files: DataFrame) -> DataFrame:
    """(file_id, position, column_name normalized) for every header column of ``files``."""
    return files.select("file_id", F.posexplode("names").alias("pos", "raw_name")).select(
        "file_id", (F.col("pos") + 1).cast("int").alias("position"), normalize_name(F.col("raw_name")).alias("column_name")
    )


def column_values(file_records: DataFrame, files: DataFrame, keys: tuple[str, ...] = ("file_id",),
                  columns: DataFrame | None = None) -> DataFrame:
    """(``keys``, position, value) for every non-null value within the header.

    Records with more fields than the header are skipped.  ``columns``
    (file_id, position and more) names the only columns to take; what else it
    has is carried along.
    """
    recs = parsed_records(file_records, files.select("file_id", "delimiter", "names"))
    # Over-long records explode to nothing; no filter refers to the split, so
    # none is pushed below it to run it again.
    fields = F.when(F.col("n_fields") <= F.col("n_names"), F.col("raw"))
    cells = recs.select(*keys, F.posexplode_outer(fields).alias("pos", "field")).select(
        *keys, (F.col("pos") + 1).cast("int").alias("position"), "field")
    if columns is not None:
        cells = join_small(cells, columns, ["file_id", "position"])
    return cells.withColumn("value", null_if_token(unquote(F.col("field")))).drop("field").where(F.col("value").isNotNull())


def first_records(file_records: DataFrame, n: int) -> DataFrame:
    """The first ``n`` non-blank records of each file by record number.

    ``row_number() <= n`` becomes a partial group limit before the shuffle,
    so a very large file contributes at most ``n`` rows per map task.  These
    are thinned out in ``FILE_SLICES`` slices of the file first, so that no
    task receives rows in proportion to the number of map tasks.
    """
    recs = file_records.where(F.col("text") != "").select("file_id", "record_no", "text")
    recs = recs.withColumn("_slice", F.pmod(F.xxhash64("record_no"), F.lit(FILE_SLICES)))
    for group in (["file_id", "_slice"], ["file_id"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("record_no"))
        recs = recs.withColumn("_rn", place).where(F.col("_rn") <= n).drop("_rn")
    return recs.drop("_slice")


def column_profiles(landed_files: DataFrame, file_records: DataFrame, sample_rows: int | None = None) -> DataFrame:
    """Per file column how many values it has and how many fit each type and layout."""
    files = readable_with_header(file_catalog(landed_files))
    recs = file_records if sample_rows is None else first_records(file_records, sample_rows)
    counters = column_values(recs, files).groupBy("file_id", "position").agg(*fit_counters(F.col("value")))
    return header_columns(files).join(counters, ["file_id", "position"], "left").fillna(0)


def infer_schema(landed_files: DataFrame, file_records: DataFrame, sample_rows: int | None = None) -> DataFrame:
    """Inferred type of every column of every readable file with a header.

    With ``sample_rows`` only each file's first that many records are used.
    """
    return column_profiles(landed_files, file_records, sample_rows).select(
        "file_id", "position", "column_name", type_from_counters().alias("data_type")
    )


def promote_timestamps(landed_files: DataFrame, file_records: DataFrame) -> DataFrame:
    """For text columns with values, the one date layout all values fit (or null)."""
    c = column_profiles(landed_files, file_records, None)
    n = F.col("n_values")
    text = (n > 0) & (F.col("n_long") < n) & (F.col("n_double") < n) & (F.col("n_boolean") < n)
    return c.where(text).select("file_id", "position", "column_name", layout_from_counters().alias("layout"))


def convert_written_dates(landed_files: DataFrame, file_records: DataFrame) -> DataFrame:
    """Values of every column that holds nothing but dates, as timestamps.

    Layouts may be mixed within a column, but two numbers before the year are
    read one way in all of it: month first if every value is a date then, else
    day first.  The choice comes from two counters per column, kept in the
    checkpoint folder, so that only values of date columns are read again.
    """
    files = readable_with_header(file_catalog(landed_files))
    values = column_values(file_records, files, ("file_id", "record_no"))
    parts = F.col("parts")
    counted = values.withColumn("parts", date_parts(F.col("value"))).groupBy("file_id", "position").agg(
        F.count(F.lit(1)).alias("n"), F.count(written_timestamp(parts, True)).alias("n_month"),
        F.count(written_timestamp(parts, False)).alias("n_day"))
    dates = counted.where("n IN (n_month, n_day)").select("file_id", "position", (F.col("n") == F.col("n_month")).alias("by_month"))
    checkpoint_root(landed_files.sparkSession)
    named = header_columns(files).join(dates, ["file_id", "position"]).checkpoint()
    stamp = F.when(F.col("by_month"), written_timestamp(parts, True)).otherwise(written_timestamp(parts, False))
    found = column_values(file_records, files, ("file_id", "record_no"), named)
    return found.withColumn("parts", date_parts(F.col("value"))).select(
        "file_id", "record_no", "position", "column_name", stamp.alias("value"))


# ------------------------------------------------------------ header checks

def upload_files(landed_files: DataFrame) -> DataFrame:
    """Catalog rows of uploads (files with a target table) and their normalized names."""
    cat = file_catalog(landed_files).where(F.col("target_table").isNotNull())
    return cat.withColumn("nnames", F.when(F.col("names").isNotNull(), normalized_names(F.col("names"))))


def table_columns(target_columns: DataFrame) -> DataFrame:
    """One row per listed table: its column names in position order."""
    return target_columns.groupBy("table_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "column_name"))), lambda s: s["column_name"])
        .alias("table_columns")
    )


def schema_check(landed_files: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Each upload's header against its target: missing and extra columns.

    A table absent from ``target_columns`` passes with both lists empty.
    """
    files = upload_files(landed_files).where(F.col("header").isNotNull())
    tables = table_columns(target_columns).withColumnRenamed("table_name", "target_table")
    joined = join_small(files, tables, "target_table", "left")
    listed = F.col("table_columns").isNotNull()
    empty = F.array().cast("array<string>")
    missing = F.when(listed, F.sort_array(F.array_except("table_columns", "nnames"))).otherwise(empty)
    extra = F.when(listed, F.sort_array(F.array_except("nnames", "table_columns"))).otherwise(empty)
    return joined.select(
        "file_id", "target_table", missing.alias("missing"), extra.alias("extra"), (F.size(missing) == 0).alias("passed")
    )


def extra_columns_report(landed_files: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Columns uploads bring beyond their target table, with how many files bring each."""
    return (
        schema_check(landed_files, target_columns)
        .select("target_table", F.explode("extra").alias("column_name"))
        .groupBy("target_table", "column_name")
        .agg(F.count(F.lit(1)).alias("files"))
    )
