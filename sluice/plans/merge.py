"""Merge uploads into their target tables by id.

A corrected or re-delivered record replaces the older version of its row
instead of standing beside it.  Merged tables keep, next to their own
columns, where each row came from (``_landed_at``, ``_file_id``,
``_record_no``).  That order alone decides which version stays, so uploads may
be merged in any order, and merging the same ones again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.joins import join_small
from sluice.operators import uploads as U
from sluice.plans.load import resolve_tables, stage_judged
from sluice.sinks.tables import PathTables

# The id column of each table that is merged.
MERGE_KEYS = {"transfers": "transfer_id", "match_events": "event_id", "club_registry": "club_id"}
ORIGIN = ("_landed_at", "_file_id", "_record_no")


def newest_versions(current: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the newest of both inputs, whole, nulls included.

    ``_versions`` counts the records with that id in the latest merge that
    had any.  The aggregate is partial, so an id repeated very often sends one
    row per task through the shuffle.  Rows without an id are left out.
    """
    columns = incoming.columns
    rows = incoming.withColumns({"_new": F.lit(1).cast("bigint"), "_versions": F.lit(None).cast("bigint")})
    if current is not None:
        rows = rows.unionByName(current.withColumn("_new", F.lit(0).cast("bigint")))
    merged = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*columns), F.struct(*ORIGIN)).alias("row"),
        F.sum("_new").alias("new"), F.max("_versions").alias("old"))
    return merged.select("row.*", F.when(F.col("new") > 0, F.col("new")).otherwise(F.col("old")).alias("_versions"))


def merge_uploads(spark: SparkSession, landed_files: DataFrame, file_records: DataFrame, target_columns: DataFrame,
                  warehouse: str, staging: str, keys: dict[str, str] | None = None) -> DataFrame:
    """Merge the records that a load would keep; returns which record stays for every id.

    Each table is written anew and swapped in when complete.
    """
    keys = keys or MERGE_KEYS
    files = landed_files.where(F.col("target_table").isin(list(keys)))
    tables = resolve_tables(files, file_records, target_columns)
    staged = stage_judged(U.judged_records(files, file_records, tables), staging)
    staged = join_small(staged, files.select("file_id", "landed_at"), "file_id").withColumns(
        dict(zip(ORIGIN, (F.col("landed_at"), F.col("file_id"), F.col("record_no")))))
    store = PathTables(spark, warehouse)
    stays = [spark.createDataFrame(
        [], "target_table string, row_id bigint, file_id bigint, record_no bigint, versions bigint")]
    for name, table in tables.items():
        current = store.read(name) if store.exists(name) else None
        store.replace(name, newest_versions(current, U.typed_rows(staged, table, ORIGIN), keys[name]))
        stays.append(store.read(name).select(
            F.lit(name).alias("target_table"), F.col(keys[name]).alias("row_id"), F.col("_file_id").alias("file_id"),
            F.col("_record_no").alias("record_no"), F.col("_versions").alias("versions")))
    return reduce(DataFrame.unionByName, stays)
