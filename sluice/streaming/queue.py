"""Landed files queued for streams in the order of their arrival.

Each call of ``add`` queues the files that are not queued yet.  They are cut
into slots of about equal size: one listing file, which a file stream takes as
a whole, and the records of its files in a folder of their own.  A micro-batch
therefore reads each of its records once and nothing else.

Records are written before the listing that names them becomes visible, and
listings are moved into the queue one by one.  After a crash, ``add`` queues
what was left out, under new slots.  One call at a time may add to a queue.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.joins import join_small
from sluice.operators.profiles import running_totals
from sluice.sinks.tables import PathTables
from sluice.streaming.listing import LISTING_SCHEMA, read_listing_stream

SLOT_BYTES = 256 << 30
LEAST_SLOTS = 4


class ArrivalQueue:
    """Listing files under ``<root>/listing``, their records under ``<root>/records/slot=<slot>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = PathTables(spark, root)

    def add(self, landed_files: DataFrame, file_records: DataFrame | None = None, slot_bytes: int = SLOT_BYTES,
            least_slots: int = LEAST_SLOTS) -> int:
        """Queue the files that are not queued yet; returns the number of new slots.

        A slot takes up to ``slot_bytes`` and one file more, or less where
        that would give fewer than ``least_slots``.  Streams that read the
        listing alone need no ``file_records``.
        """
        files = landed_files
        if self.store.exists("listing"):
            files = files.join(self.listed().select("file_id"), "file_id", "left_anti")
        size = F.coalesce("size_bytes", F.lit(0)) + 1  # a missing or empty file counts too
        total = files.agg(F.sum(size)).first()[0]
        if total is None:
            return 0
        run, width = uuid.uuid4().hex, max(1, min(slot_bytes, -(-total // least_slots)))
        placed = running_totals(files.withColumn("_all", F.lit(0)), "_all", ["landed_at", "file_id"], {"_end": size})
        number = F.floor((F.col("_end") - 1) / width)
        columns = [c.split(" ")[0] for c in LISTING_SCHEMA.split(", ") if not c.startswith("slot ")]
        slots = placed.select(*columns, F.format_string("%s-%08d", F.lit(run), number).alias("slot"))
        slots.withColumn("part", F.col("slot")).repartition("part").write.partitionBy("part").parquet(
            self.store.path(f"new/{run}"))
        if file_records is not None:
            listed = self.spark.read.schema(LISTING_SCHEMA).parquet(self.store.path(f"new/{run}"))
            join_small(file_records, listed.select("file_id", "slot"), "file_id").write.mode("append").partitionBy(
                "slot").parquet(self.store.path("records"))
        return self._publish(run)

    def _publish(self, run: str) -> int:
        """Move the listings of ``run`` into the queue, oldest first; a file stream goes by their times."""
        store = self.store
        fs, queue = store.file_system(), store.hadoop_path(store.path("listing"))
        fs.mkdirs(queue)
        folders = sorted(s.getPath().getName() for s in store.entries(store.path(f"new/{run}")) if s.isDirectory())
        parts = [p.getPath() for f in folders for p in store.entries(store.path(f"new/{run}/{f}"))
                 if p.getPath().getName().startswith("part-")]
        newest = max([s.getModificationTime() for s in fs.listStatus(queue)], default=0)
        first = max(newest, int(time.time() * 1000) - 1000 * (len(parts) + 1)) + 1000
        for i, part in enumerate(parts):
            fs.setTimes(part, first + 1000 * i, -1)
            store._rename(part, store.hadoop_path(f"{store.path('listing')}/{run}-{i:08d}.parquet"))
        return len(parts)

    def listed(self) -> DataFrame:
        return self.spark.read.schema(LISTING_SCHEMA).parquet(self.store.path("listing"))

    def stream(self, slots_per_batch: int = 1) -> DataFrame:
        return read_listing_stream(self.spark, self.store.path("listing"), slots_per_batch)

    def records_of(self, files: DataFrame) -> DataFrame:
        """Records of the queued ``files``, read from the folders of their slots alone."""
        slots = sorted(r.slot for r in files.select("slot").distinct().collect())
        paths = [p for s in slots if self.store.exists(p := f"records/slot={s}")]
        if not paths:
            return self.spark.createDataFrame([], "file_id bigint, record_no bigint, text string")
        records = self.spark.read.parquet(*[self.store.path(p) for p in paths])
        return records.join(files.select("file_id").distinct(), "file_id", "left_semi")
