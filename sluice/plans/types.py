"""Column types of every folder over time, from profiles kept per file.

Inference only needs to know how many values of a column fit each type.
These counters are kept per file and added up in the order files landed, so
a later run reads only the files it hasn't seen, and a late file takes its
place among the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.files import file_catalog
from sluice.operators.records import readable_with_header
from sluice.operators.schema import column_profiles, type_from_counters
from sluice.sinks.tables import PathTables
from sluice.streaming.listing import records_of

PROFILES_TABLE = "_column_profiles"


def update_profiles(spark: SparkSession, landed_files: DataFrame, file_records: DataFrame, warehouse: str) -> DataFrame:
    """Profile the files that ``warehouse`` doesn't know yet; returns all profiles kept there."""
    store = PathTables(spark, warehouse)
    commit = store.begin()
    new = readable_with_header(file_catalog(landed_files)).select("file_id")
    if store.exists(PROFILES_TABLE):
        new = new.join(store.read(PROFILES_TABLE).select("file_id").distinct(), "file_id", "left_anti")
    if not new.isEmpty():
        files = landed_files.join(new, "file_id", "left_semi")
        found = column_profiles(files, records_of(file_records, files))
        counters = [c for c in found.columns if c.startswith("n_")]
        commit.append(PROFILES_TABLE, found.groupBy("file_id", "column_name").agg(*[F.sum(c).alias(c) for c in counters]))
        commit.finish()
    return store.read(PROFILES_TABLE)


def type_changes(landed_files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Which file gave a folder's column its type, or changed it: folder, column_name, file_id, old_type, new_type."""
    counters = [c for c in profiles.columns if c.startswith("n_")]
    column = Window.partitionBy("folder", "column_name").orderBy("landed_at", "file_id")
    sofar = column.rowsBetween(Window.unboundedPreceding, 0)
    placed = profiles.join(landed_files.select("file_id", "folder", "landed_at"), "file_id")
    summed = placed.select("folder", "column_name", "file_id", "landed_at", *[F.sum(c).over(sofar).alias(c) for c in counters])
    typed = summed.withColumn("new_type", F.when(F.col("n_values") > 0, type_from_counters()))
    return typed.withColumn("old_type", F.lag("new_type").over(column)).where(
        F.col("new_type").isNotNull() & ~F.col("new_type").eqNullSafe(F.col("old_type"))).select(
        "folder", "column_name", "file_id", "old_type", "new_type")
