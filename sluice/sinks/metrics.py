"""Run metrics: one appended row per run, on success and on failure."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

METRICS_SCHEMA = (
    "timestamp timestamp, status string, total_columns bigint, total_rows bigint, "
    "duration_seconds double, rows_per_second double"
)


def metrics_row(status: str, total_columns: int, total_rows: int, duration_seconds: float,
                timestamp: dt.datetime | None = None) -> tuple:
    duration = round(float(duration_seconds), 3)
    rate = round(total_rows / duration, 2) if duration > 0 else 0.0
    ts = timestamp or dt.datetime.now(dt.timezone.utc)
    return (ts, status, int(total_columns), int(total_rows), duration, rate)


def append_metrics(spark: SparkSession, path: str, row: tuple) -> DataFrame | None:
    """Append one metrics row to the Parquet table at ``path``.

    A failed write is logged and never fails the run.
    """
    try:
        df = spark.createDataFrame([row], METRICS_SCHEMA)
        df.write.mode("append").parquet(path)
        return df
    except Exception as exc:  # the run's outcome must not depend on its metrics
        log.error("could not record run metrics at %s: %s", path, exc)
        return None
