"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.session import work_folder


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send at most ``rows`` texts at a time to Python, for the rest of the session.

    Texts are long; Spark's default of 10,000 rows would hold tens of
    megabytes several times over in every worker.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, str(rows))


def written(df: DataFrame, purpose: str, codec: str = "zstd") -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    Cuts the lineage: a lost executor costs a re-read of files, not a
    recomputation, and several later steps can share one computation.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
