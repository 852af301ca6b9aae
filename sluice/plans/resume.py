"""Finish a stopped streaming load from its commit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.commits import committed_files
from sluice.operators.files import file_catalog
from sluice.plans.load import load_uploads, resolve_tables
from sluice.session import checkpoint_root
from sluice.sinks.tables import PathTables

COMMITS_TABLE = "_load_commits"


def resume_after_stop(spark: SparkSession, landed_files: DataFrame, file_records: DataFrame,
                      target_columns: DataFrame, load_commits: DataFrame,
                      warehouse: str, staging: str) -> DataFrame:
    """Load only uploads the commit log does not show as committed.

    Target schemas come from all uploads, committed or not, so an inferred
    table gets the same schema as in a full load.  The files read are appended
    as one new batch to the warehouse's own commit log, which later runs
    respect too; absent and empty files stay open until they arrive.  Rows and
    log entries are committed together, so a run that died may be run again.
    """
    log = PathTables(spark, warehouse)
    commit = log.begin()
    load_commits = load_commits.select("batch_id", "file_id", "committed_at")
    if log.exists(COMMITS_TABLE):
        load_commits = load_commits.unionByName(log.read(COMMITS_TABLE))
    committed = committed_files(load_commits)
    tables = resolve_tables(landed_files, file_records, target_columns)
    pending = (
        file_catalog(landed_files).where(F.col("target_table").isNotNull() & F.col("readable"))
        .select("file_id")
        .join(committed, "file_id", "left_anti")
    )
    checkpoint_root(spark)
    pending = pending.checkpoint()  # the log it is read from grows below
    result = load_uploads(spark, landed_files, file_records, target_columns, warehouse, staging,
                          only_files=pending, tables=tables, commit=commit)
    last = load_commits.agg(F.max("batch_id")).collect()[0][0] or 0
    new = pending.select(
        F.lit(last + 1).cast("bigint").alias("batch_id"),
        "file_id",
        F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz").alias("committed_at"),
    )
    commit.append(COMMITS_TABLE, new)
    commit.finish()
    return result.outcomes
