"""The per-folder landing inventory, maintained as listings stream in.

A stateful streaming aggregation (state kept in the checkpoint); each
micro-batch rewrites the complete, folder-sized result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.files import folder_inventory
from sluice.streaming.listing import BatchCounter, run_until_done
from sluice.streaming.queue import ArrivalQueue


class InventoryStream:
    def __init__(self, spark: SparkSession, queue: ArrivalQueue, root: str, slots_per_batch: int = 1):
        self.spark = spark
        self.queue = queue
        self.root = root.rstrip("/")
        self.slots_per_batch = slots_per_batch

    def start(self, counter: BatchCounter):
        def each(batch: DataFrame, batch_id: int) -> None:
            counter.begin()
            batch.write.mode("overwrite").parquet(f"{self.root}/inventory")
            counter.finished()

        return (
            folder_inventory(self.queue.stream(self.slots_per_batch))
            .writeStream.outputMode("complete")
            .foreachBatch(each)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )

    def run(self, stop_after_batches: int | None = None, stop: Callable[[], bool] = lambda: False) -> int:
        return run_until_done(self.start, stop_after_batches, stop)

    def inventory(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/inventory")
