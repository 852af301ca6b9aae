"""Read the landing-zone tables.

``tables_dir`` holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("landed_files", "file_records", "target_columns", "load_commits")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landing:
    """The four landing-zone tables as lazily read DataFrames."""

    landed_files: DataFrame
    file_records: DataFrame
    target_columns: DataFrame
    load_commits: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Landing":
        return cls(*(read_table(spark, tables_dir, t) for t in LANDING_TABLES))
