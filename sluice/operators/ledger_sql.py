"""Reference SQL (DuckDB) for the account of landed records."""

from sluice.operators.files_sql import FILE_STATUS
from sluice.operators.snapshots_sql import KEEP_FIRST_WINNERS, KEYED_FILES, STACKED_SNAPSHOT_ROWS
from sluice.operators.uploads_sql import APPENDED_ROWS_PER_FILE, RECORD_OUTCOMES

RECORDS_PER_FATE = f"""
WITH file_fates AS (
    SELECT f.file_id, f.target_table IS NOT NULL AS upload,
           CASE WHEN s.status <> 'ok' THEN s.status
                WHEN f.target_table IS NOT NULL THEN CASE WHEN a.file_id IS NULL THEN 'refused' ELSE 'loaded' END
                WHEN k.kept THEN 'loaded' ELSE 'skipped' END AS fate
    FROM landed_files f JOIN ({FILE_STATUS}) s USING (file_id)
    LEFT JOIN ({APPENDED_ROWS_PER_FILE}) a USING (file_id) LEFT JOIN ({KEYED_FILES}) k USING (file_id)
),
outcomes AS ({RECORD_OUTCOMES}),
written AS (SELECT file_id, count(*) AS n, count(*) FILTER (WHERE text = '') AS blank FROM file_records GROUP BY ALL),
upload_rows AS (SELECT file_id, count(*) FILTER (WHERE outcome = 'rejected') AS rejected,
                       count(*) FILTER (WHERE outcome = 'kept') AS kept FROM outcomes GROUP BY ALL),
stacked_rows AS (SELECT file_id, count(*) AS n FROM ({STACKED_SNAPSHOT_ROWS}) GROUP BY ALL),
first_rows AS (SELECT file_id, count(*) AS n FROM ({KEEP_FIRST_WINNERS}) GROUP BY ALL),
counted AS (
    SELECT file_id, fate, coalesce(w.n, 0) AS records, fate = 'loaded' AS taken, coalesce(w.blank, 0) AS blank,
           CASE WHEN upload THEN coalesce(u.rejected, 0)
                ELSE coalesce(w.n - w.blank, 0) - coalesce(s.n, 0) END AS rejected,
           CASE WHEN upload THEN 0 ELSE coalesce(s.n, 0) - coalesce(h.n, 0) END AS duplicates,
           CASE WHEN upload THEN coalesce(u.kept, 0) ELSE coalesce(h.n, 0) END AS loaded
    FROM file_fates LEFT JOIN written w USING (file_id) LEFT JOIN upload_rows u USING (file_id)
    LEFT JOIN stacked_rows s USING (file_id) LEFT JOIN first_rows h USING (file_id)
)
SELECT file_id, fate, records, if(taken, 0, records) AS not_taken, if(taken, blank, 0) AS blank,
       if(taken, rejected, 0) AS rejected, if(taken, duplicates, 0) AS duplicates, if(taken, loaded, 0) AS loaded
FROM counted"""
