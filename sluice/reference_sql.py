"""Reference SQL (DuckDB dialect) by query name.

The SQL itself lives beside each operator module (``*_sql.py``); this map
says which constant states which job's result.  Tests run the SQL over the
landing tables and compare it with the Spark job.
"""

from __future__ import annotations

from sluice.operators import files_sql as fs
from sluice.operators import ledger_sql as ls
from sluice.operators import snapshots_sql as ss
from sluice.operators import uploads_sql as us

REFERENCE_SQL = {
    "consolidate_snapshots": ss.CONSOLIDATED_HISTORY,
    "union_by_name": ss.STACKED_SNAPSHOT_ROWS,
    "fill_text": ss.FILLED_CLUB_NAMES,
    "fill_and_truncate": ss.TRUNCATED_MONEY,
    "dedup_keep_first": ss.KEEP_FIRST_WINNERS,
    "dedup_stats": ss.DEDUP_COUNTS,
    "dedup_conflicts": ss.DEDUP_CONFLICT_GROUPS,
    "season_coverage": ss.SEASON_COVERAGE,
    "sorted_preview": ss.SORTED_PREVIEW,
    "table_shape": ss.HISTORY_SHAPE,
    "quality_gate": ss.QUALITY_REPORT,
    "gated_publish": ss.QUALITY_REPORT,
    "range_offenders": ss.RANGE_OFFENDERS,
    "write_parquet": ss.CONSOLIDATED_HISTORY,
    "write_csv": ss.CONSOLIDATED_HISTORY,
    "replace_table": ss.CONSOLIDATED_HISTORY,
    "file_audit": fs.FILE_STATUS,
    "csv_dialect_scan": fs.FILE_DIALECTS,
    "csv_header_scan": fs.HEADER_COLUMNS,
    "header_groups": fs.HEADER_GROUPS,
    "folder_inventory": fs.FOLDER_INVENTORY,
    "period_from_filename": fs.FILE_SEASONS,
    "commit_replays": fs.COMMIT_REPLAYS,
    "late_uploads": fs.LATE_UPLOADS,
    "duplicate_record_census": fs.REPEATED_RECORDS,
    "csv_scan": fs.FIELD_VALUES,
    "null_token_census": fs.MISSING_TOKEN_COUNTS,
    "normalize_columns": fs.NORMALIZED_COLUMNS,
    "schema_check": fs.HEADER_CHECK,
    "extra_columns_report": fs.EXTRA_COLUMN_COUNTS,
    "infer_schema": us.INFERRED_COLUMN_TYPES,
    "infer_schema_first_500": us.INFERRED_COLUMN_TYPES_FIRST_500,
    "promote_timestamps": us.TEXT_COLUMN_LAYOUTS,
    "load_uploads": us.RECORD_OUTCOMES,
    "quarantine_rows": us.REJECTED_RECORDS,
    "reject_summary": us.REJECT_REASON_COUNTS,
    "create_table": us.TARGET_TABLE_SCHEMAS,
    "append_table": us.APPENDED_ROWS_PER_FILE,
    "resume_after_stop": us.UNCOMMITTED_OUTCOMES,
    "upload_column_profile": us.LOADED_COLUMN_PROFILE,
    "load_transfers": us.LOADED_TRANSFERS,
    "load_match_events": us.LOADED_MATCH_EVENTS,
    "load_club_registry": us.LOADED_CLUB_REGISTRY,
    "load_stadiums": us.LOADED_STADIUMS,
    "merge_uploads": us.NEWEST_RECORD_PER_ID,
    "replay_rejects": us.REPLAYED_REJECTS,
    "check_not_empty": ss.NOT_EMPTY_CHECK,
    "check_min_rows": ss.MIN_ROWS_CHECK,
    "check_required_columns": ss.REQUIRED_COLUMNS_CHECK,
    "check_not_null": ss.NOT_NULL_CHECK,
    "check_range": ss.RANGE_CHECK,
    "check_positive": ss.POSITIVE_CHECK,
    "rename_aliases": ss.RENAMED_HEADER_COLUMNS,
    "project_targets": ss.TARGETS_PRESENT,
    "skip_keyless_files": ss.KEYED_FILES,
    "pad_missing_columns": ss.PADDED_TARGETS,
    "csv_folder_scan": ss.SNAPSHOT_FOLDER_RECORDS,
    "duplicate_files": fs.IDENTICAL_FILES,
    "header_drift": ss.HEADER_CHANGES,
    "refresh_history": ss.HISTORY_CHANGES,
    "landing_ledger": ls.RECORDS_PER_FATE,
}


def reference_sql() -> dict[str, str]:
    return dict(REFERENCE_SQL)
