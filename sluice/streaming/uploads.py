"""Resumable upload loading: uploads stream in as they land.

Each micro-batch takes whole files from the queue, judges their records with
the same rules as the batch loader, and writes every output under
``batch_id=<n>``: outcomes, kept rows per target table, rejects, per-table
counts and run metrics.  A replayed micro-batch overwrites exactly those
folders, so nothing is ever written twice.

A table's schema is settled when its first file is queued and stays as it is,
so that later runs add rows of the same types.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators import uploads as U
from sluice.operators.files import file_catalog
from sluice.plans.load import stage_judged
from sluice.sinks.metrics import METRICS_SCHEMA, metrics_row
from sluice.sinks.tables import PathTables
from sluice.sources.landing import Landing
from sluice.streaming.listing import BatchCounter, run_until_done
from sluice.streaming.queue import ArrivalQueue


def settled_tables(spark: SparkSession, land: Landing, root: str) -> dict[str, U.TargetTable]:
    """Target schemas kept in ``<root>/schemas``; only tables that are new there are looked up or inferred."""
    store, files = PathTables(spark, root), land.landed_files.where(F.col("target_table").isNotNull())
    if store.exists("schemas"):
        known = store.read("schemas").select(F.col("table_name").alias("target_table")).distinct()
        files = files.join(known, "target_table", "left_anti")
        if files.isEmpty():
            return U.collect_target_tables(store.read("schemas"))
    store.append("schemas", U.target_schema_table(files, land.file_records, land.target_columns))
    return U.collect_target_tables(store.read("schemas"))


class UploadStream:
    """Paths and inputs of one resumable upload load."""

    def __init__(self, spark: SparkSession, queue: ArrivalQueue, tables: dict[str, U.TargetTable], root: str,
                 slots_per_batch: int = 1):
        self.spark = spark
        self.queue = queue
        self.tables = tables
        self.root = root.rstrip("/")
        self.slots_per_batch = slots_per_batch

    def path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def _write(self, df: DataFrame, part: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(part)}/batch_id={batch_id}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        start = time.time()
        uploads = batch.where(F.col("target_table").isNotNull())
        named = {r.target_table for r in uploads.select("target_table").distinct().collect()}
        n = self._load(uploads, named, batch_id) if named else 0
        row = metrics_row("SUCCESS", 4, n, time.time() - start)
        self._write(self.spark.createDataFrame([row], METRICS_SCHEMA), "run_metrics", batch_id)

    def _load(self, uploads: DataFrame, named: set[str], batch_id: int) -> int:
        """Write what becomes of the records of ``uploads``, which go to the tables ``named``; returns their number."""
        # Staged, not cached: a cached partition is read whole by every step, whatever columns it needs.
        judged = stage_judged(U.judged_records(uploads, self.queue.records_of(uploads), self.tables),
                              f"{self.path('staging')}/batch_id={batch_id}")
        outcomes = U.record_outcomes(judged)
        self._write(outcomes, "outcomes", batch_id)
        for name in sorted(named & self.tables.keys()):
            self._write(U.typed_rows(judged, self.tables[name]), f"tables/{name}", batch_id)
        self._write(U.reject_rows(judged), "rejects", batch_id)
        counts = outcomes.groupBy("target_table").agg(
            F.count_if(F.col("outcome") == "kept").alias("kept"),
            F.count_if(F.col("outcome") == "rejected").alias("rejected"),
            F.count_if(F.col("outcome") == "file_refused").alias("refused"),
        )
        # A table counts from its first file that can be read, even if that has no records.
        read = file_catalog(uploads).where("readable").select("target_table").distinct()
        self._write(read.join(counts, "target_table", "left").fillna(0), "counts", batch_id)
        return outcomes.count()

    def start(self, counter: BatchCounter):
        def each(batch: DataFrame, batch_id: int) -> None:
            counter.begin()
            self.process(batch, batch_id)
            counter.finished()

        return (
            self.queue.stream(self.slots_per_batch)
            .writeStream.foreachBatch(each)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )

    def run(self, stop_after_batches: int | None = None, stop: Callable[[], bool] = lambda: False) -> int:
        return run_until_done(self.start, stop_after_batches, stop)

    def _read(self, part: str, schema: T.StructType | str) -> DataFrame:
        """What all micro-batches wrote; no rows before the first."""
        if not PathTables(self.spark, self.root).exists(part):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(part)).drop("batch_id")

    def outcomes(self) -> DataFrame:
        return self._read("outcomes", "file_id bigint, record_no bigint, target_table string, outcome string")

    def table(self, name: str) -> DataFrame:
        return self._read(f"tables/{name}", self.tables[name].spark_schema)

    def running_counts(self) -> DataFrame:
        """Kept, rejected and refused records per target table over all micro-batches."""
        return (
            self._read("counts", "target_table string, kept bigint, rejected bigint, refused bigint")
            .groupBy("target_table")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("kept", "rejected", "refused")])
        )
