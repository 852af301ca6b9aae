"""Load uploads under the keys a database would enforce.

Every id is there once per table, and no record refers to a player who isn't
registered.  Records count in the order their files landed.  Ids are
compared by partial aggregates; only ids that occur more than once are
joined back, so the common case costs no further shuffle of records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.joins import join_small
from sluice.functions.typing import convert
from sluice.operators import uploads as U
from sluice.plans.load import REJECTS_TABLE, resolve_tables, stage_judged
from sluice.plans.merge import MERGE_KEYS
from sluice.sinks.tables import PathTables

UNKNOWN_PLAYER = "unknown_player"
DUPLICATE_ID = "duplicate_id"


@dataclass(frozen=True)
class Reference:
    """A column whose values must be in ``known``, a table with one column of distinct values."""

    column: str
    known: DataFrame


def _value(tables: dict[str, U.TargetTable], columns: dict[str, str]) -> Column:
    """The integer in each table's column of ``columns``, from a judged record's values."""
    out = F.lit(None).cast("bigint")
    for name, column in columns.items():
        names = [c.name for c in tables[name].columns] if name in tables else []
        if column in names:
            value = convert(F.get("values", F.lit(names.index(column))), "long")
            out = F.when(F.col("target_table") == name, value).otherwise(out)
    return out


def load_with_keys(spark: SparkSession, landed_files: DataFrame, file_records: DataFrame, target_columns: DataFrame,
                   players: Reference, warehouse: str, staging: str, keys: dict[str, str] | None = None) -> DataFrame:
    """Append what a load would keep and the keys allow; returns file_id, record_no, target_table, outcome.

    A record is refused as ``unknown_player``, else as ``duplicate_id`` if an
    accepted one before it, or the table, has its id.  Refused records go to
    the reject table with their raw values.  Rows without an id are accepted.
    """
    keys = keys or MERGE_KEYS
    files = landed_files.where(F.col("target_table").isin(list(keys)))
    tables = resolve_tables(files, file_records, target_columns)
    store = PathTables(spark, warehouse)
    commit = store.begin()
    staged = stage_judged(U.judged_records(files, file_records, tables), f"{staging}/judged", raw_of=("kept",)).where("outcome = 'kept'")
    staged = join_small(staged, files.select("file_id", "landed_at"), "file_id").withColumns({
        "row_id": _value(tables, keys), "player": _value(tables, dict.fromkeys(keys, players.column))})
    known = players.known.toDF("player").withColumn("registered", F.lit(True))
    staged = join_small(staged, known, "player", "left")
    allowed = F.col("player").isNull() | F.col("registered").isNotNull()
    order = F.struct("landed_at", "file_id", "record_no")

    held = staged.where(allowed & F.col("row_id").isNotNull()).select("target_table", "row_id", order.alias("at"))
    for name in tables:
        if store.exists(name):  # rows that are there already come before all others
            before = store.read(name).select(F.lit(name).alias("target_table"), F.col(keys[name]).alias("row_id"))
            held = held.unionByName(before.where("row_id IS NOT NULL").withColumn("at", F.lit(None).cast(held.schema["at"].dataType)))
    repeated = held.groupBy("target_table", "row_id").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), F.count("at").alias("n_new")).where("n > 1").select(
        "target_table", "row_id", F.when(F.col("n") == F.col("n_new"), F.col("first")).alias("first"), F.lit(True).alias("repeated"))
    judged = join_small(staged, repeated, ["target_table", "row_id"], "left")
    later = F.col("repeated").isNotNull() & ~F.coalesce(order == F.col("first"), F.lit(False))
    reason = F.when(~allowed, F.lit(UNKNOWN_PLAYER)).when(later, F.lit(DUPLICATE_ID))
    verdicts = stage_judged(judged.withColumn("reasons", F.array_compact(F.array(reason))).withColumn(
        "outcome", F.when(F.size("reasons") > 0, F.lit("rejected")).otherwise(F.lit("kept"))), f"{staging}/verdicts")

    for name, table in tables.items():
        store.create(name, table.spark_schema)
        commit.append(name, U.typed_rows(verdicts, table))
    commit.append(REJECTS_TABLE, U.reject_rows(verdicts))
    commit.finish()
    return verdicts.select("file_id", "record_no", "target_table",
                           F.coalesce(F.get("reasons", F.lit(0)), F.lit("accepted")).alias("outcome"))
