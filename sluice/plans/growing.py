"""Load files that keep growing, and stop within a file when asked.

The warehouse remembers how far each file is loaded.  A run takes only the
records beyond that, in steps of a range of record numbers; the rows of a
step, its rejects and the new positions are committed together.  A run that
is stopped or dies between or within steps goes on from there next time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.joins import join_small
from sluice.operators import uploads as U
from sluice.plans.load import METRICS_TABLE, REJECTS_TABLE, stage_judged
from sluice.sinks.metrics import append_metrics, metrics_row
from sluice.sinks.tables import PathTables

PROGRESS_TABLE = "_file_progress"
PROGRESS_SCHEMA = (
    "run string, file_id bigint, target_table string, first_record bigint, last_record bigint, kept bigint, rejected bigint"
)


@dataclass
class GrowthRun:
    """What one run loaded: a row per file with new records, and each record's outcome."""

    files: DataFrame
    outcomes: DataFrame
    stopped: bool


def load_new_records(spark: SparkSession, landed_files: DataFrame, file_records: DataFrame, tables: dict[str, U.TargetTable],
                     warehouse: str, staging: str, step_records: int | None = None,
                     stop: Callable[[], bool] = lambda: False) -> GrowthRun:
    """Load what the uploads gained since the last run.

    With ``step_records``, a step takes at most that many records of each
    file.  ``stop`` is asked before every step.  Files lacking a target column
    are left out.  One metrics row is appended whatever the outcome.
    """
    start, status, n = time.time(), "CRITICAL_ERROR", 0
    try:
        result = _loaded(spark, landed_files, file_records, tables, PathTables(spark, warehouse), staging, step_records, stop)
        status, n = "SUCCESS", result.outcomes.count()
        return result
    finally:
        append_metrics(spark, f"{warehouse}/{METRICS_TABLE}", metrics_row(status, 4, n, time.time() - start))


def _loaded(spark: SparkSession, landed_files: DataFrame, file_records: DataFrame, tables: dict[str, U.TargetTable],
            store: PathTables, staging: str, step_records: int | None, stop: Callable[[], bool]) -> GrowthRun:
    run = uuid.uuid4().hex
    progress = spark.createDataFrame([], PROGRESS_SCHEMA)
    store.begin()
    store.create(PROGRESS_TABLE, progress.schema)
    for name, table in tables.items():
        store.create(name, table.spark_schema)
    files = U.upload_layout(landed_files, tables).where("NOT refused").select("file_id", "target_table")
    steps, schema, stopped = 0, None, False
    while not (stopped := stop()):
        commit = store.begin()
        loaded = store.read(PROGRESS_TABLE).groupBy("file_id", "target_table").agg(F.max("last_record").alias("loaded"))
        ahead = join_small(file_records, files.join(loaded, ["file_id", "target_table"], "left"), "file_id").where(
            "loaded IS NULL OR record_no > loaded")
        # Positions are small: one row per file that has grown.
        upto = F.max("record_no") if step_records is None else F.least(F.max("record_no"), F.min("record_no") + step_records - 1)
        ranges = spark.createDataFrame(ahead.groupBy("file_id").agg(F.min("record_no").alias("low"), upto.alias("high")).collect(),
                                       "file_id bigint, low bigint, high bigint")
        if ranges.isEmpty():
            break
        new = join_small(file_records, ranges, "file_id").where("record_no BETWEEN low AND high").drop("low", "high")
        staged = stage_judged(U.judged_records(landed_files, new, tables), f"{staging}/step={steps}")
        steps, schema = steps + 1, staged.schema
        for name, table in tables.items():
            commit.append(name, U.typed_rows(staged, table))
        commit.append(REJECTS_TABLE, U.reject_rows(staged))
        spans = new.groupBy("file_id").agg(F.min("record_no").alias("first_record"), F.max("record_no").alias("last_record"))
        counts = staged.groupBy("file_id").agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in ("kept", "rejected")])
        commit.append(PROGRESS_TABLE, spans.join(counts, "file_id", "left").join(files, "file_id").select(
            F.lit(run).alias("run"), "file_id", "target_table", "first_record", "last_record",
            F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected")))
        commit.finish()
        if step_records is None:
            break
    taken = store.read(PROGRESS_TABLE).where(F.col("run") == run).groupBy("file_id").agg(
        F.min("first_record").alias("first_record"), F.max("last_record").alias("last_record"),
        F.sum("kept").alias("kept"), F.sum("rejected").alias("rejected"))
    done = (U.record_outcomes(spark.read.schema(schema).parquet(staging)) if steps else spark.createDataFrame(
        [], "file_id bigint, record_no bigint, target_table string, outcome string"))
    return GrowthRun(taken, done, stopped)
