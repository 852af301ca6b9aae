"""Load uploads into target tables: judge every record, type the good ones.

The target schema of every table is small metadata (listed in
``target_columns`` or inferred by one aggregate) and is collected once.
Each upload file then gets the header positions of its table's columns, and
a *single* scan of the record table judges every record of every table by
the checks of its columns.  Typed rows of
one table are a projection of the judged records of that table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import typing as ty
from sluice.functions.csvtext import null_if_token, unquote
from sluice.functions.joins import join_small
from sluice.operators.records import headerless_as_comma, parsed_records
from sluice.operators.schema import fit_counters, type_from_counters, upload_files

TOO_MANY_FIELDS = "too_many_fields"


@dataclass(frozen=True)
class TargetColumn:
    name: str
    data_type: str
    nullable: bool
    max_length: int | None


@dataclass(frozen=True)
class TargetTable:
    name: str
    columns: tuple[TargetColumn, ...]
    listed: bool

    @property
    def spark_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, ty.SPARK_TYPES[c.data_type], True) for c in self.columns])


def clean_target_columns(target_columns: DataFrame) -> DataFrame:
    """Listed target columns with repeated copies removed."""
    return target_columns.select(
        "table_name", "column_name", "position", "data_type", "nullable", "max_length"
    ).distinct()


def inferred_table_columns(landed_files: DataFrame, file_records: DataFrame, tables: DataFrame) -> DataFrame:
    """Columns of unlisted target tables, inferred over all their files together.

    Names are the normalized header names in first-appearance order (files
    by landed_at then file_id, then position); each type is inferred over
    the values of that name in all files of the table.
    """
    files = (
        upload_files(landed_files)
        .where(F.col("readable") & F.col("header").isNotNull())
        .join(tables.select(F.col("table_name").alias("target_table")), "target_table", "left_anti")
    )
    cols = files.select(
        "target_table", "file_id", "landed_at", F.posexplode("nnames").alias("pos", "column_name")
    )
    order = cols.groupBy("target_table", "column_name").agg(
        F.min(F.struct("landed_at", "file_id", "pos")).alias("first_seen")
    )
    recs = parsed_records(file_records, files.select("file_id", "target_table", "delimiter", "nnames", "names"))
    zipped = recs.withColumn("field", F.col("raw")).withColumn("name", F.slice("nnames", 1, F.col("n_fields")))
    cells = F.when(F.col("n_fields") <= F.col("n_names"), F.arrays_zip("field", "name"))
    values = zipped.select("target_table", F.explode_outer(cells).alias("z")).select(
        "target_table", F.col("z.name").alias("column_name"), null_if_token(unquote(F.col("z.field"))).alias("value"),
    ).where(F.col("value").isNotNull())
    counters = values.groupBy("target_table", "column_name").agg(*fit_counters(F.col("value")))
    ranked = order.join(counters, ["target_table", "column_name"], "left").fillna(0)
    return ranked.select(
        F.col("target_table").alias("table_name"),
        "column_name",
        F.col("first_seen"),
        type_from_counters().alias("data_type"),
        F.lit(True).alias("nullable"),
        F.lit(None).cast("int").alias("max_length"),
    )


def target_schema_table(landed_files: DataFrame, file_records: DataFrame, target_columns: DataFrame) -> DataFrame:
    """(table_name, position, column_name, data_type, nullable, max_length, listed) for
    every table named by an upload."""
    listed = clean_target_columns(target_columns)
    named = landed_files.where(F.col("target_table").isNotNull()).select(F.col("target_table").alias("table_name")).distinct()
    listed_named = listed.join(named, "table_name", "left_semi").withColumn("listed", F.lit(True))
    inferred = inferred_table_columns(landed_files, file_records, listed)
    w = Window.partitionBy("table_name").orderBy("first_seen")
    inferred = inferred.withColumn("position", F.row_number().over(w).cast("int")).drop("first_seen")
    inferred = inferred.withColumn("listed", F.lit(False))
    cols = ["table_name", "position", "column_name", "data_type", "nullable", "max_length", "listed"]
    return listed_named.select(*cols).unionByName(inferred.select(*cols))


def collect_target_tables(schema_table: DataFrame) -> dict[str, TargetTable]:
    """Target schemas on the driver: one entry per table (a few columns each)."""
    tables: dict[str, list] = {}
    listed: dict[str, bool] = {}
    for r in schema_table.orderBy("table_name", "position").collect():
        tables.setdefault(r.table_name, []).append(
            TargetColumn(r.column_name, r.data_type, bool(r.nullable), r.max_length)
        )
        listed[r.table_name] = bool(r.listed)
    return {t: TargetTable(t, tuple(c), listed[t]) for t, c in tables.items()}


def upload_layout(landed_files: DataFrame, tables: dict[str, TargetTable]) -> DataFrame:
    """Read upload files with their table's columns and header positions.

    ``tpos[i]`` is the header position of target column ``i`` (0 when the
    header lacks it); a file lacking any target column, as every file without
    a header does, is ``refused``.
    """
    spark = landed_files.sparkSession
    columns = spark.createDataFrame([(t.name, [c.name for c in t.columns]) for t in tables.values()],
                                    "target_table string, tcols array<string>")
    files = headerless_as_comma(upload_files(landed_files).where("readable"))
    files = files.withColumn("nnames", F.coalesce("nnames", F.array().cast("array<string>")))
    files = join_small(files, columns, "target_table", "left")
    tpos = F.transform("tcols", lambda c: F.coalesce(F.array_position("nnames", c), F.lit(0)).cast("int"))
    files = files.withColumn("tpos", tpos)
    refused = F.coalesce(F.exists("tpos", lambda p: p == 0), F.lit(True))
    return files.withColumn("refused", refused)


def _no_reasons() -> Column:
    return F.array().cast("array<string>")


def _reasons(values: Column, table: TargetTable) -> Column:
    """Reasons per target column, in position order: type, then null, then length.

    The checks are written out for each column, so Spark compiles them, and a
    good record is walked through them once without building an array.
    """
    checks = []
    for i, c in enumerate(table.columns):
        v = F.get(values, F.lit(i))
        if c.data_type != "string":
            checks.append(F.when(v.isNotNull() & ~ty.fits(v, c.data_type), F.lit(f"type:{c.name}")))
        if not c.nullable:
            checks.append(F.when(v.isNull(), F.lit(f"null:{c.name}")))
        if c.max_length is not None:
            checks.append(F.when(F.char_length(v) > c.max_length, F.lit(f"length:{c.name}")))
    if not checks:
        return _no_reasons()
    return F.when(F.coalesce(*checks).isNull(), _no_reasons()).otherwise(F.array_compact(F.array(*checks)))


def judged_records(landed_files: DataFrame, file_records: DataFrame, tables: dict[str, TargetTable]) -> DataFrame:
    """Every non-blank record of every read upload with its outcome.

    Columns: file_id, record_no, target_table, outcome ('kept', 'rejected',
    'file_refused'), reasons (empty unless rejected), values (the target
    columns' texts in position order, missing tokens as null), plus the
    file columns needed for reject rows.
    """
    files = upload_layout(landed_files, tables).select(
        "file_id", "target_table", "folder", "file_name", "delimiter", "names", "nnames",
        "tpos", "refused",
    )
    recs = parsed_records(file_records, files)
    # One step at a time, as a lambda variable is computed once however often it is used.
    fields = F.transform(F.transform("tpos", lambda p: F.get(F.col("raw"), p - 1)), unquote)
    recs = recs.withColumn("values", F.transform(fields, lambda v: null_if_token(v)))
    too_many = F.col("n_fields") > F.col("n_names")
    reasons = F.when(F.col("refused"), _no_reasons()).when(too_many, F.array(F.lit(TOO_MANY_FIELDS)))
    for name, table in tables.items():
        reasons = reasons.when(F.col("target_table") == name, _reasons(F.col("values"), table))
    outcome = (
        F.when(F.col("refused"), F.lit("file_refused"))
        .when(F.size("reasons") > 0, F.lit("rejected"))
        .otherwise(F.lit("kept"))
    )
    return recs.withColumn("reasons", reasons).withColumn("outcome", outcome)


def record_outcomes(judged: DataFrame) -> DataFrame:
    return judged.select("file_id", "record_no", "target_table", "outcome")


def quarantine_rows(judged: DataFrame) -> DataFrame:
    """Rejected records of non-refused files with every reason.

    Rejected records are picked by exploding a conditional one-element
    array instead of a filter, which Spark would push below the judging
    projection and so judge every record twice.
    """
    picked = F.when(F.col("outcome") == "rejected", F.array(F.col("reasons")))
    return judged.select("file_id", "record_no", "target_table", F.explode_outer(picked).alias("r")).where(
        F.col("r").isNotNull()
    ).select("file_id", "record_no", "target_table", F.col("r").alias("reasons"))


def typed_rows(judged: DataFrame, table: TargetTable, carried: tuple[str, ...] = ()) -> DataFrame:
    """Kept records of ``table`` converted to its column types, in position order, then the ``carried`` columns."""
    kept = judged.where((F.col("target_table") == table.name) & (F.col("outcome") == "kept"))
    return kept.select(*[
        ty.convert(F.get(F.col("values"), i), c.data_type).cast(ty.SPARK_TYPES[c.data_type]).alias(c.name)
        for i, c in enumerate(table.columns)
    ], *carried)


def _json_string(c: Column) -> Column:
    """JSON text of a string (``null`` for null), using Spark's JSON writer for escaping."""
    return F.regexp_extract(F.to_json(F.array(c)), r"(?s)^\[(.*)\]\z", 1)


def _error_text(reasons: Column) -> Column:
    def describe(r: Column) -> Column:
        kind = F.substring_index(r, ":", 1)
        col = F.substring(r, F.length(kind) + 2, F.length(r))
        return (
            F.when(r == TOO_MANY_FIELDS, F.lit("record has more fields than the header"))
            .when(kind == "type", F.concat(F.lit("value of "), col, F.lit(" does not fit its type")))
            .when(kind == "null", F.concat(F.lit("required column "), col, F.lit(" is null")))
            .when(kind == "length", F.concat(F.lit("value of "), col, F.lit(" is longer than allowed")))
            .otherwise(r)
        )

    return F.array_join(F.transform(reasons, describe), "; ")


def reject_rows(judged: DataFrame) -> DataFrame:
    """Reject-table rows: table, source file, readable error and the raw values as JSON."""
    rej = judged.where(F.col("outcome") == "rejected")
    width = F.greatest(F.col("n_fields"), F.col("n_names"))

    def pair(i: Column) -> Column:
        key = F.when(i <= F.col("n_names"), F.get(F.col("nnames"), i - 1)).otherwise(
            F.concat(F.lit("_extra_"), (i - F.col("n_names")).cast("string"))
        )
        value = null_if_token(unquote(F.get(F.col("raw"), i - 1)))
        return F.concat(_json_string(key), F.lit(":"), _json_string(value))

    data = F.concat(F.lit("{"), F.array_join(F.transform(F.sequence(F.lit(1), width), pair), ","), F.lit("}"))
    return rej.select(
        "file_id",
        "record_no",
        F.col("target_table").alias("table_name"),
        F.concat_ws("/", "folder", "file_name").alias("source_file"),
        _error_text(F.col("reasons")).alias("error"),
        data.alias("data"),
    )


def reject_summary(judged: DataFrame) -> DataFrame:
    """Rejected records per table and reason (a record counts under each of its reasons)."""
    return (
        quarantine_rows(judged)
        .select("target_table", F.explode(F.array_distinct("reasons")).alias("reason"))
        .groupBy("target_table", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def appended_per_file(landed_files: DataFrame, judged: DataFrame, tables: dict[str, TargetTable]) -> DataFrame:
    """Kept records per read, non-refused upload file (zero allowed)."""
    files = upload_layout(landed_files, tables).where(~F.col("refused")).select("file_id", "target_table")
    kept = judged.where(F.col("outcome") == "kept").groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_appended"))
    return files.join(kept, "file_id", "left").select(
        "file_id", "target_table", F.coalesce(F.col("rows_appended"), F.lit(0)).cast("bigint").alias("rows_appended")
    )


def table_schemas(tables: dict[str, TargetTable], spark) -> DataFrame:
    """One row per column of every target table (what creating them produces)."""
    rows = [
        (t.name, i + 1, c.name, c.data_type, c.nullable if t.listed else True)
        for t in tables.values() for i, c in enumerate(t.columns)
    ]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, nullable boolean")


def column_profile(typed: DataFrame, table_name: str) -> DataFrame:
    """Non-null, null and distinct non-null counts of every column, in one aggregate."""
    aggs = []
    for c in typed.columns:
        col = F.col(f"`{c}`")
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(col).alias("non_null"),
            F.count_if(col.isNull()).alias("nulls"),
            F.count_distinct(col).alias("distinct_values"),
        ))
    return typed.agg(F.array(*aggs).alias("p")).select(F.lit(table_name).alias("target_table"), F.inline("p"))


def column_cardinality(typed: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each column's distinct non-null values."""
    aggs = [F.struct(F.lit(c).alias("column_name"),
                     F.approx_count_distinct(F.col(f"`{c}`"), rsd).cast("double").alias("distinct_estimate"))
            for c in typed.columns]
    return typed.agg(F.array(*aggs).alias("p")).select(F.lit(table_name).alias("target_table"), F.inline("p"))

