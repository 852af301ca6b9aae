"""Load uploads into their target tables with rejects and run metrics.

The judged records are computed once and written as a staging table in
the shared work folder.  That cuts the lineage (a lost executor re-reads
staged files instead of re-parsing the landing zone), and each later step
reads only the columns it needs.  The table isn't partitioned by target
table: Spark would sort the wide rows of every task for that, in memory.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import uploads as U
from sluice.operators.files import file_catalog
from sluice.sinks.metrics import append_metrics, metrics_row
from sluice.sinks.tables import PathTables, TableCommit

log = logging.getLogger(__name__)

REJECTS_TABLE = "_rejects"
METRICS_TABLE = "_run_metrics"


@dataclass
class LoadResult:
    outcomes: DataFrame
    staged: DataFrame
    tables: dict
    created: list = field(default_factory=list)


def audit_uploads(landed_files: DataFrame, file_ids: DataFrame | None = None) -> None:
    """Log every upload that cannot be read (missing or zero bytes)."""
    cat = file_catalog(landed_files).where(F.col("target_table").isNotNull() & (F.col("status") != "ok"))
    if file_ids is not None:
        cat = cat.join(file_ids, "file_id", "left_semi")
    for r in cat.select("path", "status").toLocalIterator():
        log.warning("upload %s is %s and is not loaded", r.path, r.status)


def resolve_tables(landed_files: DataFrame, file_records: DataFrame, target_columns: DataFrame) -> dict:
    return U.collect_target_tables(U.target_schema_table(landed_files, file_records, target_columns))


def stage_judged(judged: DataFrame, path: str, raw_of: tuple[str, ...] = ("rejected",)) -> DataFrame:
    """Write the judged records and read them back.

    Only records whose outcome is in ``raw_of`` keep their raw fields and
    header names, which reject rows are made of.
    """
    logged = F.col("outcome").isin(*raw_of)
    rows = judged.select(
        "file_id", "record_no", "target_table", "outcome", "reasons", "values", "folder", "file_name",
        *[F.when(logged, F.col(c)).alias(c) for c in ("nnames", "raw")], "n_fields", "n_names")
    rows.write.mode("overwrite").parquet(path)
    return judged.sparkSession.read.schema(rows.schema).parquet(path)


def load_uploads(spark: SparkSession, landed_files: DataFrame, file_records: DataFrame,
                 target_columns: DataFrame, warehouse: str, staging: str,
                 only_files: DataFrame | None = None, tables: dict | None = None,
                 record_success: bool = True, commit: TableCommit | None = None) -> LoadResult:
    """Judge, stage and append every read upload (or only ``only_files``).

    Absent target tables are created first; kept rows are appended by
    column name and rejects to the reject table, all in one commit, and one
    metrics row recorded.  A load that died may be run again: its records are
    there once.  Given a ``commit``, its caller adds to it and finishes it.
    ``record_success=False`` leaves the metrics of a successful load to the
    caller.  Returns the per-record outcomes read from the staging table.
    """
    start = time.time()
    status, n = "CRITICAL_ERROR", 0
    store = PathTables(spark, warehouse)
    try:
        audit_uploads(landed_files, only_files)
        if tables is None:
            tables = resolve_tables(landed_files, file_records, target_columns)
        created = [name for name, t in tables.items() if store.create(name, t.spark_schema)]
        for name in created:
            log.info("created table %s", name)
        files = landed_files if only_files is None else landed_files.join(only_files, "file_id", "left_semi")
        staged = stage_judged(U.judged_records(files, file_records, tables), staging)
        own = commit or store.begin()
        for name, t in tables.items():
            own.append(name, U.typed_rows(staged, t))
        own.append(REJECTS_TABLE, U.reject_rows(staged))
        outcomes = U.record_outcomes(staged)
        n = outcomes.count()
        if commit is None:
            own.finish()
        status = "SUCCESS"
        return LoadResult(outcomes, staged, tables, created)
    finally:
        if record_success or status != "SUCCESS":
            append_metrics(spark, store.path(METRICS_TABLE), metrics_row(status, 4, n, time.time() - start))
