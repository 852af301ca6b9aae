"""Keep the published snapshot history up to date, season by season.

A snapshot file only holds rows of its own season, and the season is part of
the history's key.  The history is therefore kept in one part per season, and
new files are merged with the parts of their seasons alone: adding a season
reads and shuffles nothing of the others.

Each row keeps the place it came from (folder, file name, record number), so
a late file can still take precedence over rows published before it.  A
refresh writes the new parts under a folder of its own and then lists its
files in ``_history_files``.  That listing is what publishes them: a refresh
that dies earlier leaves no trace in the history and is simply run again.
One refresh at a time may write to a warehouse.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.snapshots import (
    DEFAULT_SPEC, SnapshotSpec, fill_values, report_collisions, snapshot_layout, stacked_rows,
)
from sluice.sinks.tables import PathTables

log = logging.getLogger(__name__)

FILES_TABLE = "_history_files"
PARTS = "player_history_by_season"
PLACE = ("folder", "file_name", "record_no")


def _row_schema(spec: SnapshotSpec) -> T.StructType:
    numbers = {*spec.integer_columns, *spec.money_columns, spec.period_column, "record_no"}
    columns = [*spec.output_columns, *PLACE]
    return T.StructType([T.StructField(c, T.LongType() if c in numbers else T.StringType()) for c in columns])


def published_rows(spark: SparkSession, warehouse: str, seasons: list | None = None,
                   spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """The published history with the place of every row; of the given ``seasons`` only, if any are named."""
    store, schema = PathTables(spark, warehouse), _row_schema(spec)
    newest = []
    if store.exists(FILES_TABLE):
        newest = store.read(FILES_TABLE).groupBy(spec.period_column).agg(F.max_by("run", "run_no").alias("run")).collect()
    newest = [r for r in newest if seasons is None or r[0] in seasons]
    if not newest:
        return spark.createDataFrame([], schema)
    root = store.path(PARTS)
    parts = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).option(
        "basePath", root).parquet(*sorted({f"{root}/run={r.run}" for r in newest}))
    current = F.lit(False)
    for season, run in newest:
        current = current | (F.col(spec.period_column).eqNullSafe(F.lit(season).cast("bigint")) & (F.col("run") == run))
    return parts.where(current).select(schema.names)


def published_history(spark: SparkSession, warehouse: str, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """The history as last refreshed: one row per key."""
    return published_rows(spark, warehouse, spec=spec).select(*spec.output_columns)


def merged_rows(published: DataFrame, incoming: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """First row per key over both inputs, and what that did to the published one.

    ``change`` is 'inserted' for a new key, 'updated' if another column
    differs, else null.  The aggregate is partial, so a key repeated very
    often sends one row per task through the shuffle.
    """
    others = [c for c in spec.output_columns if c not in spec.dedup_keys]
    row = F.struct(*PLACE, F.struct(*others).alias("values"))

    def first(of: str) -> Column:
        return F.min(F.when(F.col("_of") == of, row)).alias(of)

    both = published.withColumn("_of", F.lit("old")).unionByName(incoming.withColumn("_of", F.lit("new")))
    found = both.groupBy(*spec.dedup_keys).agg(first("old"), first("new")).withColumn("first", F.least("old", "new"))
    change = F.when(F.col("old").isNull(), "inserted").when(
        ~F.col("first.values").eqNullSafe(F.col("old.values")), "updated")
    return found.select(*spec.dedup_keys, "first.values.*", *[f"first.{c}" for c in PLACE], change.alias("change"))


def refresh_history(spark: SparkSession, landed_files: DataFrame, file_records: DataFrame, warehouse: str,
                    spec: SnapshotSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the snapshot files that the history in ``warehouse`` lacks; returns the rows added or changed.

    Files are known by folder and name.  Without new files nothing is written
    and no row is returned.  The history always equals a consolidation of all
    files it has seen, whatever their order of arrival.
    """
    store, season = PathTables(spark, warehouse), spec.period_column
    files, run_no = landed_files, 0
    if store.exists(FILES_TABLE):
        known = store.read(FILES_TABLE)
        run_no = known.agg(F.max("run_no")).first()[0] + 1
        files = files.join(known.select("folder", "file_name"), ["folder", "file_name"], "left_anti")
    layout = snapshot_layout(files, spec).where("kept")
    seasons = [r[0] for r in layout.select(season).distinct().collect()]
    columns = [*spec.output_columns, "change"]
    if not seasons:
        log.info("no new snapshot files")
        empty = T.StructType([f for f in _row_schema(spec) if f.name in columns]).add("change", "string")
        return spark.createDataFrame([], empty)
    report_collisions(layout.where("collides"), spec, raise_error=True)

    incoming = fill_values(stacked_rows(files, file_records, spec, check=False), spec).drop("file_id")
    merged = merged_rows(published_rows(spark, warehouse, seasons, spec), incoming, spec)
    run = uuid.uuid4().hex
    part = f"{store.path(PARTS)}/run={run}"
    merged.write.partitionBy(season).parquet(part)
    # One file, so that the refresh is published as a whole.
    layout.select("folder", "file_name", season, F.lit(run).alias("run"), F.lit(run_no).cast("bigint").alias("run_no")).coalesce(
        1).write.mode("append").parquet(store.path(FILES_TABLE))
    return spark.read.schema(merged.schema).parquet(part).where("change IS NOT NULL").select(columns)
