"""Ready-to-run jobs over a landing zone held as Parquet tables.

Each function takes ``(spark, tables_dir)``, reads the landing tables
from ``tables_dir`` and returns the job's result as a DataFrame.  Jobs
that write (tables, datasets, rejects, metrics) write under a new folder
in the session's shared checkpoint folder and return what they wrote,
read back.  Those that take a ``warehouse`` write their tables, rejects
and run history there instead, and later runs add to them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import clubs as Cl
from sluice.operators import commits as C
from sluice.operators import dialects as D
from sluice.operators import files as Fi
from sluice.operators import ledger as Le
from sluice.operators import profiles as P
from sluice.operators import quality as Q
from sluice.operators import records as R
from sluice.operators import schema as Sc
from sluice.operators import snapshots as S
from sluice.operators import uploads as U
from sluice.plans import load as L
from sluice.plans.backfill import warehouse_backfill as run_backfill
from sluice.plans.keyed import Reference
from sluice.plans.keyed import load_with_keys as run_keyed
from sluice.plans.merge import merge_uploads as run_merge
from sluice.plans.publish import HISTORY_TABLE
from sluice.plans.publish import gated_publish as run_gated_publish
from sluice.plans.publish import publish_valid_history as run_valid_publish
from sluice.plans.refresh import refresh_history as run_refresh
from sluice.plans.replay import replay_rejects as run_replay
from sluice.plans.replay import without_length_limits
from sluice.plans.single import LoadRefused
from sluice.plans.single import load_csv_file as run_single
from sluice.plans.types import type_changes, update_profiles
from sluice.session import work_folder
from sluice.sinks.files import read_dataset, write_dataset
from sluice.sinks.metrics import METRICS_SCHEMA
from sluice.sinks.tables import PathTables, replace_catalog_table
from sluice.sources.landing import Landing, read_table
from sluice.streaming.inventory import InventoryStream
from sluice.streaming.queue import ArrivalQueue
from sluice.streaming.snapshots import SnapshotStream
from sluice.streaming.uploads import UploadStream, settled_tables

log = logging.getLogger(__name__)


def _landing(spark: SparkSession, tables_dir: str) -> Landing:
    return Landing.read(spark, tables_dir)


def _places(spark: SparkSession, purpose: str, warehouse: str | None) -> tuple[str, str]:
    """The warehouse a run writes to (the named one, or one of its own) and its staging folder."""
    own = work_folder(spark, purpose)
    return (warehouse or f"{own}/warehouse").rstrip("/"), f"{own}/staging"


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    land = _landing(spark, tables_dir)
    return S.consolidate_snapshots(land.landed_files, land.file_records)


# ------------------------------------------------------------------- files

def file_audit(spark, tables_dir):
    return Fi.file_audit(_landing(spark, tables_dir).landed_files)


def csv_dialect_scan(spark, tables_dir):
    return Fi.csv_dialect_scan(_landing(spark, tables_dir).landed_files)


def csv_header_scan(spark, tables_dir):
    return Fi.csv_header_scan(_landing(spark, tables_dir).landed_files)


def header_groups(spark, tables_dir):
    return Fi.header_groups(_landing(spark, tables_dir).landed_files)


def folder_inventory(spark, tables_dir):
    return Fi.folder_inventory(_landing(spark, tables_dir).landed_files)


def period_from_filename(spark, tables_dir):
    return Fi.period_from_filename(_landing(spark, tables_dir).landed_files)


def csv_scan(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return R.csv_scan(land.landed_files, land.file_records)


def csv_folder_scan(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return R.csv_folder_scan(land.landed_files, land.file_records)


def null_token_census(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return R.null_token_census(land.landed_files, land.file_records)


# ------------------------------------------------------------------ schema

def normalize_columns(spark, tables_dir):
    return Sc.normalize_columns(_landing(spark, tables_dir).landed_files)


def infer_schema(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return Sc.infer_schema(land.landed_files, land.file_records)


def infer_schema_first_500(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return Sc.infer_schema(land.landed_files, land.file_records, sample_rows=500)


def promote_timestamps(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return Sc.promote_timestamps(land.landed_files, land.file_records)


def convert_written_dates(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return Sc.convert_written_dates(land.landed_files, land.file_records)


def dialect_from_records(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return D.dialect_from_records(land.landed_files, land.file_records)


def schema_check(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return Sc.schema_check(land.landed_files, land.target_columns)


def extra_columns_report(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return Sc.extra_columns_report(land.landed_files, land.target_columns)


# --------------------------------------------------------------- snapshots

def consolidate_snapshots(spark, tables_dir):
    """The consolidated history, written once so that the rows removed as duplicates can be reported."""
    land = _landing(spark, tables_dir)
    run = S.consolidate(land.landed_files, land.file_records)
    path = f"{work_folder(spark, 'consolidate_snapshots')}/history"
    run.rows.write.parquet(path)
    log.warning("deduplication: %s", run.dedup_report())
    return spark.read.schema(run.rows.schema).parquet(path)


def refresh_history(spark, tables_dir, warehouse=None, cutoff="2021-07-01 00:00:00"):
    """The rows that files landed since ``cutoff`` add to the published history or change in it."""
    land = _landing(spark, tables_dir)
    root, _ = _places(spark, "refresh_history", warehouse)
    before = land.landed_files.where(F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz"))
    run_refresh(spark, before, land.file_records, root)
    return run_refresh(spark, land.landed_files, land.file_records, root)


def landing_ledger(spark, tables_dir):
    land = _landing(spark, tables_dir)
    tables = L.resolve_tables(land.landed_files, land.file_records, land.target_columns)
    return Le.landing_ledger(land.landed_files, land.file_records, tables)


def club_spells(spark, tables_dir):
    return Cl.club_spells(_history(spark, tables_dir))


def club_seasons(spark, tables_dir):
    return Cl.club_seasons(_history(spark, tables_dir))


def rename_aliases(spark, tables_dir):
    return S.rename_aliases(_landing(spark, tables_dir).landed_files)


def project_targets(spark, tables_dir):
    return S.project_targets(_landing(spark, tables_dir).landed_files)


def skip_keyless_files(spark, tables_dir):
    return S.skip_keyless_files(_landing(spark, tables_dir).landed_files)


def pad_missing_columns(spark, tables_dir):
    return S.pad_missing_columns(_landing(spark, tables_dir).landed_files)


def header_drift(spark, tables_dir):
    return S.header_drift(_landing(spark, tables_dir).landed_files)


def union_by_name(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return S.union_by_name(land.landed_files, land.file_records)


def fill_text(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return S.fill_text(land.landed_files, land.file_records)


def fill_and_truncate(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return S.fill_and_truncate(land.landed_files, land.file_records)


def dedup_keep_first(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return S.dedup_keep_first(land.landed_files, land.file_records)


def dedup_stats(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return S.dedup_stats(land.landed_files, land.file_records)


def dedup_conflicts(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return S.dedup_conflicts(land.landed_files, land.file_records)


def season_coverage(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return S.season_coverage(land.landed_files, land.file_records)


def sorted_preview(spark, tables_dir):
    return S.sorted_preview(_history(spark, tables_dir))


def table_shape(spark, tables_dir):
    return S.table_shape(_history(spark, tables_dir))


def approx_distinct_players_per_season(spark, tables_dir):
    est = P.approx_distinct_per_group(_history(spark, tables_dir), "fifa_year", "sofifa_id")
    return est.withColumnRenamed("estimate", "players")


def approx_value_quantiles(spark, tables_dir):
    return P.approx_quartiles(_history(spark, tables_dir), "fifa_year", "value_eur")


# ----------------------------------------------------------------- quality

def check_not_empty(spark, tables_dir):
    return Q.check_not_empty(_history(spark, tables_dir))


def check_min_rows(spark, tables_dir):
    return Q.check_min_rows(_history(spark, tables_dir))


def check_required_columns(spark, tables_dir):
    return Q.check_required_columns(_history(spark, tables_dir))


def check_not_null(spark, tables_dir):
    return Q.check_not_null(_history(spark, tables_dir))


def check_range(spark, tables_dir):
    return Q.check_range(_history(spark, tables_dir))


def range_offenders(spark, tables_dir):
    return Q.range_offenders(_history(spark, tables_dir))


def check_positive(spark, tables_dir):
    return Q.check_positive(_history(spark, tables_dir))


def quality_gate(spark, tables_dir):
    return Q.quality_gate(_history(spark, tables_dir))


# ------------------------------------------------------------------- sinks

def gated_publish(spark, tables_dir, warehouse=None):
    land = _landing(spark, tables_dir)
    out, _ = _places(spark, "gated_publish", warehouse)
    result = run_gated_publish(spark, land.landed_files, land.file_records,
                               output_path=f"{out}/{HISTORY_TABLE}", metrics_path=f"{out}/{L.METRICS_TABLE}")
    if result.error or result.report is None:
        raise RuntimeError(result.error or "publish failed before the quality report")
    return result.report


def run_metrics(spark, tables_dir, warehouse=None):
    land = _landing(spark, tables_dir)
    out, _ = _places(spark, "run_metrics", warehouse)
    run_gated_publish(spark, land.landed_files, land.file_records,
                      output_path=f"{out}/{HISTORY_TABLE}", metrics_path=f"{out}/{L.METRICS_TABLE}")
    return spark.read.schema(METRICS_SCHEMA).parquet(f"{out}/{L.METRICS_TABLE}")


def _write_and_read(spark, tables_dir, fmt: str):
    history = _history(spark, tables_dir)
    path = write_dataset(history, f"{work_folder(spark, 'write_' + fmt)}/history", fmt)
    return read_dataset(spark, path, fmt, history.schema)


def write_parquet(spark, tables_dir):
    return _write_and_read(spark, tables_dir, "parquet")


def write_csv(spark, tables_dir):
    return _write_and_read(spark, tables_dir, "csv")


def replace_table(spark, tables_dir):
    history = _history(spark, tables_dir)
    folder = work_folder(spark, "replace_table")
    replace_catalog_table(history, "consolidated_history", f"{folder}/consolidated_history")
    return replace_catalog_table(history, "consolidated_history", f"{folder}/consolidated_history")


# ----------------------------------------------------------------- uploads

def _judged(spark, tables_dir):
    land = _landing(spark, tables_dir)
    tables = L.resolve_tables(land.landed_files, land.file_records, land.target_columns)
    return land, tables, U.judged_records(land.landed_files, land.file_records, tables)


def _load(spark, tables_dir, purpose: str, table: str | None = None, warehouse: str | None = None):
    """Load all uploads, or only those for ``table``; returns the landing zone, the warehouse and the result."""
    land = _landing(spark, tables_dir)
    out, staging = _places(spark, purpose, warehouse)
    files = land.landed_files if table is None else land.landed_files.where(F.col("target_table") == table)
    result = L.load_uploads(spark, files, land.file_records, land.target_columns,
                            warehouse=out, staging=staging)
    return land, out, result


def load_uploads(spark, tables_dir, warehouse=None):
    return _load(spark, tables_dir, "load_uploads", warehouse=warehouse)[2].outcomes


def merge_uploads(spark, tables_dir, warehouse=None):
    land = _landing(spark, tables_dir)
    return run_merge(spark, land.landed_files, land.file_records, land.target_columns,
                     *_places(spark, "merge_uploads", warehouse))


def replay_rejects(spark, tables_dir, warehouse=None):
    """Retry the rejects of ``warehouse`` without length limits; one without a reject log is loaded first."""
    land = _landing(spark, tables_dir)
    out, staging = _places(spark, "replay_rejects", warehouse)
    tables = L.resolve_tables(land.landed_files, land.file_records, land.target_columns)
    if not PathTables(spark, out).exists(L.REJECTS_TABLE):
        L.load_uploads(spark, land.landed_files, land.file_records, land.target_columns, out, f"{staging}/load",
                       tables=tables)
    return run_replay(spark, land.landed_files, land.file_records, without_length_limits(tables), out,
                      f"{staging}/replay")


def warehouse_backfill(spark, tables_dir, warehouse=None):
    land = _landing(spark, tables_dir)
    return run_backfill(spark, land.landed_files, land.file_records, land.target_columns,
                        *_places(spark, "warehouse_backfill", warehouse))


def _load_table(spark, tables_dir, table: str):
    _, out, result = _load(spark, tables_dir, f"load_{table}", table)
    return spark.read.schema(result.tables[table].spark_schema).parquet(f"{out}/{table}")


def load_transfers(spark, tables_dir):
    return _load_table(spark, tables_dir, "transfers")


def load_match_events(spark, tables_dir):
    return _load_table(spark, tables_dir, "match_events")


def load_club_registry(spark, tables_dir):
    return _load_table(spark, tables_dir, "club_registry")


def load_stadiums(spark, tables_dir):
    return _load_table(spark, tables_dir, "stadiums")


def quarantine_rows(spark, tables_dir):
    _, _, judged = _judged(spark, tables_dir)
    return U.quarantine_rows(judged)


def reject_log(spark, tables_dir):
    _, out, _ = _load(spark, tables_dir, "reject_log")
    return spark.read.parquet(f"{out}/{L.REJECTS_TABLE}")


def reject_summary(spark, tables_dir):
    _, _, judged = _judged(spark, tables_dir)
    return U.reject_summary(judged)


def create_table(spark, tables_dir):
    land = _landing(spark, tables_dir)
    tables = L.resolve_tables(land.landed_files, land.file_records, land.target_columns)
    store = PathTables(spark, f"{work_folder(spark, 'create_table')}/warehouse")
    for name, table in tables.items():
        store.create(name, table.spark_schema)
    return U.table_schemas(tables, spark)


def append_table(spark, tables_dir):
    land, out, result = _load(spark, tables_dir, "append_table")
    return U.appended_per_file(land.landed_files, result.staged, result.tables)


def _staged(spark, tables_dir, purpose: str):
    """Judged records written once, without loading any table."""
    _, tables, judged = _judged(spark, tables_dir)
    return tables, L.stage_judged(judged, f"{work_folder(spark, purpose)}/staging")


def upload_column_profile(spark, tables_dir):
    tables, staged = _staged(spark, tables_dir, "upload_column_profile")
    parts = [U.column_profile(U.typed_rows(staged, t), name) for name, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_column_cardinality(spark, tables_dir):
    tables, staged = _staged(spark, tables_dir, "approx_column_cardinality")
    parts = [U.column_cardinality(U.typed_rows(staged, t), name) for name, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_csv_file(spark, tables_dir, warehouse=None, file=None, table=None, step_records=None, stop=lambda: False):
    """Load one upload, named by id or path, into ``table`` (default: its own target table).

    Without a name it is the upload with the most records.
    """
    land = _landing(spark, tables_dir)
    if file is None:
        uploads = land.landed_files.where(F.col("target_table").isNotNull()).select("file_id")
        named = land.file_records.join(uploads, "file_id", "left_semi").groupBy("file_id").count().orderBy(
            F.col("count").desc(), "file_id")
    else:
        named = land.landed_files.where((F.col("file_id").cast("string") == str(file))
                                        | (F.concat_ws("/", "folder", "file_name") == str(file)))
    found = named.select("file_id").first()
    if found is None:
        raise LoadRefused(f"no upload {file or ''} is listed")
    out, staging = _places(spark, "load_csv_file", warehouse)
    return run_single(spark, land.landed_files, land.file_records, land.target_columns, found.file_id, out, staging,
                      table, step_records, stop)


def load_with_keys(spark, tables_dir, warehouse=None):
    """Load uploads so that ids are unique per table and players are registered."""
    land = _landing(spark, tables_dir)
    players = Reference("player_id", read_table(spark, tables_dir, "registered_players").select("player_id"))
    return run_keyed(spark, land.landed_files, land.file_records, land.target_columns, players,
                     *_places(spark, "load_with_keys", warehouse))


def publish_valid_history(spark, tables_dir, warehouse=None):
    land = _landing(spark, tables_dir)
    return run_valid_publish(spark, land.landed_files, land.file_records, *_places(spark, "publish_valid_history", warehouse))


def schema_evolution(spark, tables_dir, warehouse=None):
    """Which file gave each folder's columns their types; ``warehouse`` keeps the profiles of files seen before."""
    land = _landing(spark, tables_dir)
    out, _ = _places(spark, "schema_evolution", warehouse)
    return type_changes(land.landed_files, update_profiles(spark, land.landed_files, land.file_records, out))


# ------------------------------------------------------------ commit log

def commit_replays(spark, tables_dir):
    return C.commit_replays(_landing(spark, tables_dir).load_commits)


def late_uploads(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return C.late_uploads(land.landed_files, land.load_commits)


def resume_after_stop(spark, tables_dir, warehouse=None):
    from sluice.plans.resume import resume_after_stop as run_resume

    land = _landing(spark, tables_dir)
    return run_resume(spark, land.landed_files, land.file_records, land.target_columns, land.load_commits,
                      *_places(spark, "resume_after_stop", warehouse))


# --------------------------------------------------------------- streaming
#
# Each run queues the files that are new in the landing zone and streams what
# is left.  With a ``warehouse``, a stopped stream goes on from its checkpoint
# there.  ``stop`` is asked between micro-batches.

def _upload_stream(spark, tables_dir, warehouse, stop) -> UploadStream:
    land = _landing(spark, tables_dir)
    out, _ = _places(spark, "upload_stream", warehouse)
    queue = ArrivalQueue(spark, f"{out}/_queue")
    queue.add(land.landed_files, land.file_records)
    root = f"{out}/_upload_stream"
    stream = UploadStream(spark, queue, settled_tables(spark, land, root), root)
    stream.run(stop=stop)
    return stream


def resumable_load(spark, tables_dir, warehouse=None, stop=lambda: False):
    """Outcome of every upload record streamed so far."""
    return _upload_stream(spark, tables_dir, warehouse, stop).outcomes()


def streaming_load_counts(spark, tables_dir, warehouse=None, stop=lambda: False):
    """Kept, rejected and refused records per target table, as counted while uploads stream in."""
    return _upload_stream(spark, tables_dir, warehouse, stop).running_counts()


def streaming_consolidate_snapshots(spark, tables_dir, warehouse=None, stop=lambda: False):
    """First-arrived row per player, season and club."""
    land = _landing(spark, tables_dir)
    out, _ = _places(spark, "snapshot_stream", warehouse)
    queue = ArrivalQueue(spark, f"{out}/_queue")
    queue.add(land.landed_files, land.file_records)
    stream = SnapshotStream(spark, queue, f"{out}/_snapshot_stream")
    stream.run(stop=stop)
    return stream.history()


def streaming_folder_inventory(spark, tables_dir, warehouse=None, stop=lambda: False):
    """The folder inventory, kept current while listings stream in."""
    out, _ = _places(spark, "inventory_stream", warehouse)
    queue = ArrivalQueue(spark, f"{out}/_listing_queue")
    queue.add(_landing(spark, tables_dir).landed_files)
    stream = InventoryStream(spark, queue, f"{out}/_inventory_stream")
    stream.run(stop=stop)
    return stream.inventory()


# ---------------------------------------------------------------- profiles

def duplicate_record_census(spark, tables_dir):
    return P.duplicate_record_census(_landing(spark, tables_dir).file_records)


def duplicate_files(spark, tables_dir):
    land = _landing(spark, tables_dir)
    return P.duplicate_files(land.landed_files, land.file_records)
