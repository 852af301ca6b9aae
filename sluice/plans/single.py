"""Load one given CSV file into one named table, creating the table when absent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import uploads as U
from sluice.operators.files import file_catalog
from sluice.operators.schema import normalized_names
from sluice.plans.growing import load_new_records


class LoadRefused(RuntimeError):
    pass


def load_csv_file(spark: SparkSession, landed_files: DataFrame, file_records: DataFrame,
                  target_columns: DataFrame, file_id: int, warehouse: str, staging: str,
                  table_name: str | None = None, step_records: int | None = None,
                  stop: Callable[[], bool] = lambda: False) -> DataFrame:
    """Load file ``file_id`` into ``table_name`` (default: its target table).

    Fails for a missing or empty file and, when the table is listed in
    ``target_columns``, for a header lacking any of its columns, before
    anything is written.  An unlisted table is created from the types
    inferred over this file alone.  With ``step_records`` the load commits
    after so many records and ends there if ``stop`` says so; the next run goes
    on from that place.  Records loaded before are not loaded again.  Returns
    (record_no, outcome) of this run's records.
    """
    one = landed_files.where(F.col("file_id") == file_id)
    info = file_catalog(one).collect()
    if not info:
        raise LoadRefused(f"file {file_id} is not listed")
    f = info[0]
    if f.status != "ok" or f.header is None:
        raise LoadRefused(f"file {f.path} is {f.status if f.status != 'ok' else 'without a header'}")
    table = table_name or f.target_table
    if not table:
        raise LoadRefused(f"no target table for {f.path}")
    one = one.withColumn("target_table", F.lit(table))
    records = file_records.where(F.col("file_id") == file_id)
    tables = U.collect_target_tables(U.target_schema_table(one, records, target_columns))
    target = tables[table]
    if target.listed:
        names = set(spark.createDataFrame([(f.names,)], "n array<string>")
                    .select(normalized_names(F.col("n")).alias("n")).first().n)
        missing = sorted(c.name for c in target.columns if c.name not in names)
        if missing:
            raise LoadRefused(f"{f.path} lacks required column(s) {missing} of table {table}")
    result = load_new_records(spark, one, records, {table: target}, warehouse, staging, step_records, stop)
    return result.outcomes.select("record_no", "outcome")
