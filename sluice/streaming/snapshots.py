"""Incremental snapshot consolidation: first-arrived row per key, across restarts.

Each micro-batch takes whole files from the queue, types and fills their
records exactly as the batch consolidation does, and keeps the first row per
key (a partial group limit, so a hot key costs one row per task).  Because
files come in the order of their arrival, a key written once is settled: only
keys that no earlier micro-batch has written are added.

The written history is the set of seen keys.  It is kept in one folder per
season, which is part of the key, so a micro-batch reads the key columns of
the seasons of its own files and nothing else.  It writes under
``batch_id=<n>``; a replay overwrites that folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators import snapshots as S
from sluice.sinks.tables import PathTables
from sluice.streaming.listing import BatchCounter, run_until_done
from sluice.streaming.queue import ArrivalQueue

ARRIVAL_ORDER = ("landed_at", "file_id", "record_no")


class SnapshotStream:
    def __init__(self, spark: SparkSession, queue: ArrivalQueue, root: str, spec: S.SnapshotSpec = S.DEFAULT_SPEC,
                 slots_per_batch: int = 1):
        self.spark = spark
        self.queue = queue
        self.root = root.rstrip("/")
        self.spec = spec
        self.slots_per_batch = slots_per_batch

    def path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def _written(self) -> DataFrame:
        spec = self.spec
        numbers = {*spec.integer_columns, *spec.money_columns, spec.period_column, "batch_id"}
        schema = T.StructType([T.StructField(c, T.LongType() if c in numbers else T.StringType())
                               for c in (*spec.output_columns, "batch_id")])
        if not PathTables(self.spark, self.root).exists("history"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path("history"))

    def seen_keys(self, seasons: list[int | None], batch_id: int) -> DataFrame:
        """Keys of ``seasons`` that micro-batches before ``batch_id`` have written."""
        season = F.col(self.spec.period_column)
        wanted = season.isin([s for s in seasons if s is not None])
        if None in seasons:
            wanted = wanted | season.isNull()
        return self._written().where((F.col("batch_id") < batch_id) & wanted).select(*self.spec.dedup_keys)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spec = self.spec
        layout = S.snapshot_layout(batch, spec).where("kept")
        seasons = [r[0] for r in layout.select(spec.period_column).distinct().collect()]
        if not seasons:
            return
        files = batch.join(layout.select("file_id"), "file_id", "left_semi")
        stacked = S.stacked_rows(batch, self.queue.records_of(files), spec, check=False, order_columns=("landed_at",))
        first = S.keep_first(S.fill_values(stacked, spec), spec.dedup_keys, [F.col(c) for c in ARRIVAL_ORDER])
        seen = self.seen_keys(seasons, batch_id)
        same_key = reduce(lambda a, b: a & b, [first[k].eqNullSafe(seen[k]) for k in spec.dedup_keys])
        fresh = first.join(seen, same_key, "left_anti").select(*spec.output_columns)
        fresh.write.mode("overwrite").partitionBy(spec.period_column).parquet(f"{self.path('history')}/batch_id={batch_id}")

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

    def history(self) -> DataFrame:
        """One row per key: its first-arrived row."""
        return self._written().select(*self.spec.output_columns)
