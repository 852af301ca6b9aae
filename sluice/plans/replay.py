"""Retry logged rejects after the length limits of their target tables were lifted."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.joins import join_small
from sluice.operators import uploads as U
from sluice.operators.records import tasks_for
from sluice.plans.load import REJECTS_TABLE, stage_judged
from sluice.sinks.tables import PathTables

SETTLED_TABLE = "_settled_rejects"
KEY = ["file_id", "record_no"]


def without_length_limits(tables: dict[str, U.TargetTable]) -> dict[str, U.TargetTable]:
    return {name: replace(t, columns=tuple(replace(c, max_length=None) for c in t.columns))
            for name, t in tables.items()}


def open_rejects(store: PathTables) -> DataFrame:
    """(file_id, record_no) of every line of the reject log that no replay has loaded yet."""
    logged = store.read(REJECTS_TABLE).select(*KEY)
    if store.exists(SETTLED_TABLE):
        logged = logged.join(store.read(SETTLED_TABLE), KEY, "left_anti")
    return logged


def rejected_records(landed_files: DataFrame, file_records: DataFrame, rejects: DataFrame, path: str) -> DataFrame:
    """Write the records that ``rejects`` names and read them back.

    Both sides are dealt over as many tasks as the uploads' records fill, so
    no task sorts or holds more of them as the landing zone or the log grows.
    """
    uploads = landed_files.where(F.col("target_table").isNotNull()).select("file_id")
    records = join_small(file_records, uploads, "file_id", "left_semi")
    tasks = tasks_for(records)
    found = records.repartition(tasks, *KEY).join(rejects.repartition(tasks, *KEY).hint("merge"), KEY, "left_semi")
    found.write.parquet(path)
    return file_records.sparkSession.read.schema(found.schema).parquet(path)


def replay_rejects(spark: SparkSession, landed_files: DataFrame, file_records: DataFrame,
                   tables: dict[str, U.TargetTable], warehouse: str, staging: str) -> DataFrame:
    """Judge every open reject by ``tables`` again; returns file_id, record_no, target_table, outcome.

    Records that now pass ('loaded') are appended to their tables and noted as
    settled in the same commit, so that later replays leave them alone even if
    this one dies; the log itself is never rewritten.  The others
    ('still_rejected') stay open.
    """
    store = PathTables(spark, warehouse)
    commit = store.begin()
    records = rejected_records(landed_files, file_records, open_rejects(store), f"{staging}-records")
    staged = stage_judged(U.judged_records(landed_files, records, tables), staging)
    for name, table in tables.items():
        commit.append(name, U.typed_rows(staged, table))
    passed = F.col("outcome") == "kept"
    commit.append(SETTLED_TABLE, staged.where(passed).select("file_id", "record_no"))
    commit.finish()
    return staged.select("file_id", "record_no", "target_table",
                         F.when(passed, "loaded").otherwise("still_rejected").alias("outcome"))
