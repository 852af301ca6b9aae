"""Build small landing zones in tests: listed files and their raw records."""

from __future__ import annotations

import datetime as dt

from sluice.sources.landing import Landing

LANDED_SCHEMA = (
    "file_id bigint, folder string, file_name string, target_table string, on_disk boolean, "
    "size_bytes bigint, line_ending string, header string, landed_at timestamp_ntz"
)
RECORDS_SCHEMA = "file_id bigint, record_no bigint, text string"
TARGET_SCHEMA = (
    "table_name string, column_name string, position int, data_type string, nullable boolean, max_length int"
)
COMMITS_SCHEMA = "batch_id bigint, file_id bigint, committed_at timestamp_ntz"


def landing(spark, files, target_columns=(), commits=()):
    """``files``: (file_id, folder, file_name, target_table, header, [record texts]).

    Record numbers are 1..n; a ``None`` header makes a zero-byte file.
    """
    listed, records = [], []
    base = dt.datetime(2020, 1, 1)
    for i, (fid, folder, name, target, header, texts) in enumerate(files):
        size = 0 if header is None else len(header) + sum(len(t) + 1 for t in texts) + 1
        listed.append((fid, folder, name, target, True, size, None if header is None else "LF", header,
                       base + dt.timedelta(days=i)))
        records += [(fid, n + 1, t) for n, t in enumerate(texts)]
    return Landing(
        spark.createDataFrame(listed, LANDED_SCHEMA),
        spark.createDataFrame(records, RECORDS_SCHEMA),
        spark.createDataFrame(list(target_columns), TARGET_SCHEMA),
        spark.createDataFrame(list(commits), COMMITS_SCHEMA),
    )
