"""Reference SQL (DuckDB) for the per-file and per-record scans.

Complete queries over the views ``landed_files``, ``file_records``,
``target_columns`` and ``load_commits``, restating the rules of the file
catalog, header parsing and field splitting independently of the Spark
code, as a test of it.
"""

# Per-file catalog: status, readability, detected delimiter and header names.
FILE_CATALOG_CTE = r"""
WITH base AS (
    SELECT *,
           CASE WHEN NOT on_disk THEN 'missing' WHEN size_bytes = 0 THEN 'empty' ELSE 'ok' END AS status,
           on_disk AND coalesce(size_bytes <> 0, true) AS readable,
           regexp_replace(header, '^\x{FEFF}', '') AS h
    FROM landed_files
),
counted AS (
    SELECT *, regexp_replace(h, '"[^"]*("|$)', '', 'g') AS outside FROM base
),
dialect AS (
    SELECT *,
           length(outside) - length(replace(outside, ',', '')) AS c_comma,
           length(outside) - length(replace(outside, chr(9), '')) AS c_tab,
           length(outside) - length(replace(outside, ';', '')) AS c_semi,
           length(outside) - length(replace(outside, '|', '')) AS c_pipe
    FROM counted
),
catalog AS (
    SELECT *,
           CASE WHEN header IS NULL THEN NULL
                WHEN c_tab > c_comma AND c_tab >= c_semi AND c_tab >= c_pipe THEN chr(9)
                WHEN c_semi > c_comma AND c_semi > c_tab AND c_semi >= c_pipe THEN ';'
                WHEN c_pipe > c_comma AND c_pipe > c_tab AND c_pipe > c_semi THEN '|'
                ELSE ',' END AS delimiter
    FROM dialect
),
named AS (
    SELECT *,
           CASE WHEN header IS NULL THEN NULL ELSE list_transform(
               regexp_extract_all(delimiter || h,
                   CASE delimiter WHEN ',' THEN ',("(?:[^"]|"")*"|[^,]*)'
                                  WHEN chr(9) THEN '\t("(?:[^"]|"")*"|[^\t]*)'
                                  WHEN ';' THEN ';("(?:[^"]|"")*"|[^;]*)'
                                  ELSE '\|("(?:[^"]|"")*"|[^|]*)' END, 1),
               lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END)
           END AS names
    FROM catalog
)
"""

# Records of readable files (comma-separated without a header), split with the file's delimiter.
SPLIT_RECORDS_CTE = FILE_CATALOG_CTE + r""",
split AS (
    SELECT r.file_id, r.record_no, coalesce(n.names, []) AS names,
           list_transform(
               regexp_extract_all(coalesce(n.delimiter, ',') || r.text,
                   CASE coalesce(n.delimiter, ',') WHEN ',' THEN ',("(?:[^"]|"")*"|[^,]*)'
                                    WHEN chr(9) THEN '\t("(?:[^"]|"")*"|[^\t]*)'
                                    WHEN ';' THEN ';("(?:[^"]|"")*"|[^;]*)'
                                    ELSE '\|("(?:[^"]|"")*"|[^|]*)' END, 1),
               lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM file_records r JOIN named n USING (file_id)
    WHERE n.readable AND r.text <> ''
)
"""

FILE_STATUS = FILE_CATALOG_CTE + """
SELECT file_id, folder || '/' || file_name AS path, size_bytes, status FROM named"""

FILE_DIALECTS = FILE_CATALOG_CTE + """
SELECT file_id, delimiter, '"' AS quote FROM named WHERE header IS NOT NULL"""

HEADER_COLUMNS = FILE_CATALOG_CTE + """
SELECT file_id, CAST(generate_subscripts(names, 1) AS INTEGER) AS position, unnest(names) AS column_name
FROM named WHERE header IS NOT NULL"""

HEADER_GROUPS = FILE_CATALOG_CTE + """
SELECT delimiter, names AS header, count(*)::BIGINT AS files, list_sort(list(file_id)) AS file_ids
FROM named WHERE header IS NOT NULL AND on_disk GROUP BY delimiter, names"""

FOLDER_INVENTORY = FILE_CATALOG_CTE + """
SELECT folder, count(*)::BIGINT AS files,
       count(*) FILTER (WHERE status = 'ok')::BIGINT AS ok_files,
       count(*) FILTER (WHERE status = 'empty')::BIGINT AS empty_files,
       count(*) FILTER (WHERE status = 'missing')::BIGINT AS missing_files,
       coalesce(sum(size_bytes), 0)::BIGINT AS bytes,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM named GROUP BY folder"""

FILE_SEASONS = """
SELECT file_id, file_name,
       CASE WHEN regexp_replace(file_name, '[^0-9]', '', 'g') = '' THEN NULL
            ELSE TRY_CAST('20' || regexp_replace(file_name, '[^0-9]', '', 'g') AS BIGINT) END AS fifa_year
FROM landed_files"""

COMMIT_REPLAYS = """
SELECT file_id, count(DISTINCT batch_id)::BIGINT AS batches,
       min(committed_at) AS first_committed, max(committed_at) AS last_committed
FROM load_commits GROUP BY file_id HAVING count(DISTINCT batch_id) > 1"""

LATE_UPLOADS = """
WITH committed AS (SELECT DISTINCT file_id FROM load_commits),
latest AS (SELECT max(landed_at) AS t FROM landed_files WHERE file_id IN (SELECT file_id FROM committed))
SELECT file_id, target_table, landed_at FROM landed_files, latest
WHERE target_table IS NOT NULL AND on_disk AND coalesce(size_bytes <> 0, true)
  AND file_id NOT IN (SELECT file_id FROM committed) AND landed_at < latest.t"""

REPEATED_RECORDS = """
SELECT file_id, count(nullif(text, ''))::BIGINT AS records, count(DISTINCT nullif(text, ''))::BIGINT AS distinct_texts,
       (count(nullif(text, '')) - count(DISTINCT nullif(text, '')))::BIGINT AS repeated
FROM file_records GROUP BY file_id"""

NULL_TOKENS_LIST = """['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
 '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']"""

FIELD_VALUES = SPLIT_RECORDS_CTE + f""",
positions AS (
    SELECT file_id, record_no, names, fields,
           unnest(range(1, greatest(len(fields), len(names)) + 1)) AS position
    FROM split
)
SELECT file_id, record_no, CAST(position AS INTEGER) AS position, names[position] AS column_name,
       CASE WHEN list_contains({NULL_TOKENS_LIST}, fields[position]) THEN NULL ELSE fields[position] END AS value
FROM positions"""

MISSING_TOKEN_COUNTS = SPLIT_RECORDS_CTE + f""",
positions AS (
    SELECT file_id, names, fields, unnest(range(1, least(len(fields), len(names)) + 1)) AS position
    FROM split
)
SELECT file_id, CAST(position AS INTEGER) AS position, names[position] AS column_name,
       fields[position] AS token, count(*)::BIGINT AS rows
FROM positions WHERE list_contains({NULL_TOKENS_LIST}, fields[position])
GROUP BY ALL"""

# Normalized names: strip outer white space, lower-case, spaces to underscores.
NORMALIZED_HEADER_CTE = FILE_CATALOG_CTE + r""",
cols AS (
    SELECT file_id, target_table, CAST(generate_subscripts(names, 1) AS INTEGER) AS position,
           unnest(names) AS column_name
    FROM named WHERE header IS NOT NULL
),
norm AS (
    SELECT *, replace(lower(regexp_replace(column_name, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')), ' ', '_') AS normalized_name
    FROM cols
)
"""

NORMALIZED_COLUMNS = NORMALIZED_HEADER_CTE + """
SELECT file_id, position, column_name, normalized_name,
       count(*) OVER (PARTITION BY file_id, normalized_name) > 1 AS collides
FROM norm"""

HEADER_CHECK = NORMALIZED_HEADER_CTE + """,
tc AS (SELECT DISTINCT table_name, column_name FROM target_columns),
files AS (SELECT file_id, target_table FROM named WHERE target_table IS NOT NULL AND header IS NOT NULL),
missing AS (
    SELECT f.file_id, list_sort(list(tc.column_name)) AS missing
    FROM files f JOIN tc ON tc.table_name = f.target_table
    WHERE tc.column_name NOT IN (SELECT normalized_name FROM norm n WHERE n.file_id = f.file_id)
    GROUP BY f.file_id
),
extra AS (
    SELECT f.file_id, list_sort(list(DISTINCT n.normalized_name)) AS extra
    FROM files f JOIN norm n USING (file_id)
    WHERE f.target_table IN (SELECT table_name FROM tc)
      AND n.normalized_name NOT IN (SELECT column_name FROM tc WHERE tc.table_name = f.target_table)
    GROUP BY f.file_id
)
SELECT f.file_id, f.target_table, coalesce(m.missing, []::VARCHAR[]) AS missing,
       coalesce(e.extra, []::VARCHAR[]) AS extra, m.missing IS NULL AS passed
FROM files f LEFT JOIN missing m USING (file_id) LEFT JOIN extra e USING (file_id)"""

EXTRA_COLUMN_COUNTS = HEADER_CHECK.replace(
    "SELECT f.file_id, f.target_table, coalesce(m.missing",
    "SELECT target_table, column_name, count(*)::BIGINT AS files FROM (SELECT f.target_table, "
    "unnest(coalesce(e.extra, []::VARCHAR[])) AS column_name, coalesce(m.missing",
) + ") GROUP BY ALL"

# Files whose header line and record texts, in record order, equal another file's.
IDENTICAL_FILES = FILE_CATALOG_CTE + """,
content AS (
    SELECT n.file_id, n.header AS head,
           coalesce(list(r.text ORDER BY r.record_no) FILTER (WHERE r.record_no IS NOT NULL), []) AS body
    FROM named n LEFT JOIN file_records r USING (file_id)
    WHERE n.readable AND n.header IS NOT NULL
    GROUP BY n.file_id, n.header
),
groups AS (SELECT file_id, min(file_id) OVER (PARTITION BY head, body) AS group_first,
                  count(*) OVER (PARTITION BY head, body) AS copies FROM content)
SELECT file_id, group_first, copies::BIGINT AS copies FROM groups WHERE copies > 1"""
