"""Repair target tables after a load that crashed and was replayed.

The tables mark each row with the file and record it came from.  Rows that
replayed batches appended again are removed, and records that never arrived
are added.  A table that is right already is left as it is, so a second
repair changes nothing, and one that dies may be run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import uploads as U
from sluice.operators.commits import committed_files
from sluice.plans.load import resolve_tables, stage_judged
from sluice.plans.resume import COMMITS_TABLE
from sluice.sinks.tables import PathTables, align

MARKS = ("_file_id", "_record_no")


def marked_rows(staged: DataFrame, table: U.TargetTable) -> DataFrame:
    """Typed rows of ``table`` with the file and record each came from."""
    return U.typed_rows(staged.withColumns(dict(zip(MARKS, (F.col("file_id"), F.col("record_no"))))), table, MARKS)


def repair_tables(spark: SparkSession, landed_files: DataFrame, file_records: DataFrame, target_columns: DataFrame,
                  load_commits: DataFrame, warehouse: str, staging: str) -> DataFrame:
    """Leave each record that a load would keep once in its table; returns the counts per file.

    Rows whose record a load would not keep are removed too.  Files without a
    commit are noted as committed.
    """
    tables = resolve_tables(landed_files, file_records, target_columns)
    staged = stage_judged(U.judged_records(landed_files, file_records, tables), staging)
    store = PathTables(spark, warehouse)
    reports = [spark.createDataFrame([], "file_id bigint, before bigint, stayed bigint, after bigint")]
    for name, table in tables.items():
        wanted = marked_rows(staged, table)
        found = align(store.read(name), wanted.schema) if store.exists(name) else wanted.limit(0)
        copies = found.groupBy(*MARKS).agg(F.count(F.lit(1)).alias("copies"))
        both = wanted.select(*MARKS).withColumn("wanted", F.lit(1)).join(copies, list(MARKS), "full")
        counts = both.groupBy(F.col("_file_id").alias("file_id")).agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("before"), F.count_if(F.expr("wanted = 1 AND copies > 0")).alias("stayed"),
            F.count("wanted").alias("after"))
        path = f"{staging}-report/{name}"
        counts.write.parquet(path)  # before the table changes
        report = spark.read.schema(reports[0].schema).parquet(path)
        reports.append(report)
        if not report.where("before <> stayed OR after <> stayed").isEmpty():
            stays = found.dropDuplicates(list(MARKS)).join(wanted.select(*MARKS), list(MARKS), "left_semi")
            store.replace(name, stays.select(wanted.columns).unionByName(wanted.join(copies, list(MARKS), "left_anti")))
    files = U.upload_layout(landed_files, tables)
    log = load_commits.select("batch_id", "file_id", "committed_at")
    if store.exists(COMMITS_TABLE):
        log = log.unionByName(store.read(COMMITS_TABLE))
    last = log.agg(F.max("batch_id")).first()[0] or 0
    commit = store.begin()
    commit.append(COMMITS_TABLE, files.select("file_id").join(committed_files(log), "file_id", "left_anti").select(
        F.lit(last + 1).cast("bigint").alias("batch_id"), "file_id", F.localtimestamp().alias("committed_at")))
    commit.finish()
    counts = reduce(DataFrame.unionByName, reports)
    number = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("before", "stayed", "after")}
    return files.where("NOT refused").select("file_id", "target_table").join(counts, "file_id", "left").select(
        "file_id", "target_table", number["before"].alias("rows_before"),
        (number["before"] - number["stayed"]).alias("rows_removed"), (number["after"] - number["stayed"]).alias("rows_added"),
        number["after"].alias("rows_after"))
