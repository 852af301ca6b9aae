"""Reference SQL (DuckDB) for the snapshot consolidation and its reports.

Each constant is a complete query over the views ``landed_files`` and
``file_records``; the shared part is the typed stack of snapshot rows.
They restate the consolidation rules independently of the Spark code and
serve as a test of it.
"""

# Parse each kept snapshot file's header and records, rename, type, tag the season.
STACKED_SNAPSHOT_ROWS_CTE = r"""
WITH snapshot_files AS (
    SELECT file_id, folder, file_name,
           list_transform(
               regexp_extract_all(',' || regexp_replace(header, '^\x{FEFF}', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
           ) AS names
    FROM landed_files
    WHERE starts_with(folder, 'raw/players/') AND on_disk AND ends_with(file_name, '.csv')
),
renamed AS (
    SELECT *,
           list_transform(names, lambda n: CASE n WHEN 'club' THEN 'club_name'
                                             WHEN 'nationality' THEN 'nationality_name' ELSE n END) AS rn,
           regexp_replace(file_name, '[^0-9]', '', 'g') AS digits
    FROM snapshot_files
),
kept_files AS (
    SELECT *, CASE WHEN digits = '' THEN NULL ELSE TRY_CAST('20' || digits AS BIGINT) END AS fifa_year
    FROM renamed
    WHERE names IS NOT NULL AND list_contains(rn, 'sofifa_id')
),
split AS (
    SELECT k.file_id, k.folder, k.file_name, r.record_no, k.rn, k.fifa_year,
           regexp_extract_all(',' || r.text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
    FROM file_records r JOIN kept_files k USING (file_id)
    WHERE r.text <> ''
),
valued AS (
    SELECT file_id, folder, file_name, record_no, fifa_year,
           list_transform(rn, lambda n: n) AS rn,
           list_transform(raw, lambda f: CASE
               WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS vals
    FROM split
    WHERE len(raw) <= len(rn)
),
tokens AS (
    SELECT file_id, folder, file_name, record_no, fifa_year,
           list_transform(vals, lambda v: CASE WHEN v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
               '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
               THEN NULL ELSE v END) AS vals,
           rn
    FROM valued
),
integers AS (
    SELECT *, list_transform(vals, lambda v: CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN v END) AS ints
    FROM tokens
),
stacked AS (
    SELECT file_id, folder, file_name, record_no,
           CAST(ints[list_position(rn, 'sofifa_id')] AS BIGINT) AS sofifa_id,
           vals[list_position(rn, 'short_name')] AS short_name,
           CAST(ints[list_position(rn, 'overall')] AS BIGINT) AS overall,
           CAST(ints[list_position(rn, 'potential')] AS BIGINT) AS potential,
           CAST(vals[list_position(rn, 'value_eur')] AS DOUBLE) AS value_eur,
           CAST(vals[list_position(rn, 'wage_eur')] AS DOUBLE) AS wage_eur,
           CAST(ints[list_position(rn, 'age')] AS BIGINT) AS age,
           vals[list_position(rn, 'club_name')] AS club_name,
           vals[list_position(rn, 'nationality_name')] AS nationality_name,
           fifa_year
    FROM integers
),
filled AS (
    SELECT file_id, folder, file_name, record_no, sofifa_id, short_name, overall, potential,
           CAST(trunc(coalesce(value_eur, 0)) AS BIGINT) AS value_eur,
           CAST(trunc(coalesce(wage_eur, 0)) AS BIGINT) AS wage_eur,
           age, coalesce(club_name, 'Free Agent') AS club_name, nationality_name, fifa_year
    FROM stacked
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sofifa_id, fifa_year, club_name
                                 ORDER BY folder, file_name, record_no) AS rn_
    FROM filled
),
history AS (
    SELECT sofifa_id, short_name, overall, potential, value_eur, wage_eur, age, club_name,
           nationality_name, fifa_year
    FROM ranked WHERE rn_ = 1
)
"""

CONSOLIDATED_HISTORY = STACKED_SNAPSHOT_ROWS_CTE + "SELECT * FROM history"

STACKED_SNAPSHOT_ROWS = STACKED_SNAPSHOT_ROWS_CTE + """
SELECT file_id, record_no, sofifa_id, short_name, overall, potential, value_eur, wage_eur, age,
       club_name, nationality_name, fifa_year
FROM stacked"""

FILLED_CLUB_NAMES = STACKED_SNAPSHOT_ROWS_CTE + "SELECT file_id, record_no, club_name FROM filled"

TRUNCATED_MONEY = STACKED_SNAPSHOT_ROWS_CTE + "SELECT file_id, record_no, value_eur, wage_eur FROM filled"

KEEP_FIRST_WINNERS = STACKED_SNAPSHOT_ROWS_CTE + """
SELECT file_id, record_no, sofifa_id, fifa_year, club_name FROM ranked WHERE rn_ = 1"""

DEDUP_COUNTS = STACKED_SNAPSHOT_ROWS_CTE + """
SELECT (SELECT count(*) FROM stacked)::BIGINT AS rows_before,
       (SELECT count(*) FROM history)::BIGINT AS rows_after,
       ((SELECT count(*) FROM stacked) - (SELECT count(*) FROM history))::BIGINT AS rows_removed"""

DEDUP_CONFLICT_GROUPS = STACKED_SNAPSHOT_ROWS_CTE + """,
winners AS (SELECT * FROM ranked WHERE rn_ = 1)
SELECT f.sofifa_id, f.fifa_year, f.club_name, count(*)::BIGINT AS rows,
       bool_or(f.short_name IS DISTINCT FROM w.short_name OR f.overall IS DISTINCT FROM w.overall
               OR f.potential IS DISTINCT FROM w.potential OR f.value_eur IS DISTINCT FROM w.value_eur
               OR f.wage_eur IS DISTINCT FROM w.wage_eur OR f.age IS DISTINCT FROM w.age
               OR f.nationality_name IS DISTINCT FROM w.nationality_name) AS conflicting
FROM filled f JOIN winners w
  ON f.sofifa_id IS NOT DISTINCT FROM w.sofifa_id AND f.fifa_year IS NOT DISTINCT FROM w.fifa_year
 AND f.club_name = w.club_name
GROUP BY 1, 2, 3
HAVING count(*) > 1"""

SEASON_COVERAGE = STACKED_SNAPSHOT_ROWS_CTE + """,
f AS (SELECT fifa_year, count(*)::BIGINT AS files FROM kept_files GROUP BY 1),
s AS (SELECT fifa_year, count(*)::BIGINT AS rows_stacked FROM stacked GROUP BY 1),
k AS (SELECT fifa_year, count(*)::BIGINT AS rows_kept,
             count(*) FILTER (WHERE club_name = 'Free Agent')::BIGINT AS free_agent_rows,
             count(DISTINCT sofifa_id)::BIGINT AS players
      FROM history GROUP BY 1)
SELECT f.fifa_year, f.files, coalesce(s.rows_stacked, 0)::BIGINT AS rows_stacked,
       coalesce(k.rows_kept, 0)::BIGINT AS rows_kept, coalesce(k.free_agent_rows, 0)::BIGINT AS free_agent_rows,
       coalesce(k.players, 0)::BIGINT AS players
FROM f LEFT JOIN s ON f.fifa_year IS NOT DISTINCT FROM s.fifa_year
       LEFT JOIN k ON f.fifa_year IS NOT DISTINCT FROM k.fifa_year"""

SORTED_PREVIEW = STACKED_SNAPSHOT_ROWS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY sofifa_id NULLS LAST, fifa_year NULLS LAST, club_name) AS INTEGER) AS rank,
       sofifa_id, short_name, fifa_year, overall, club_name, value_eur
FROM history
ORDER BY sofifa_id NULLS LAST, fifa_year NULLS LAST, club_name
LIMIT 10"""

HISTORY_SHAPE = STACKED_SNAPSHOT_ROWS_CTE + """
SELECT count(*)::BIGINT AS total_rows, 10::BIGINT AS total_columns FROM history"""

QUALITY_REPORT = STACKED_SNAPSHOT_ROWS_CTE + """,
n AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE sofifa_id IS NULL) AS n_id,
             count(*) FILTER (WHERE short_name IS NULL) AS n_name,
             count(*) FILTER (WHERE fifa_year IS NULL) AS n_year,
             count(*) FILTER (WHERE overall IS NULL OR overall NOT BETWEEN 1 AND 99) AS n_range,
             count(*) FILTER (WHERE age <= 0) AS n_age
      FROM history)
SELECT * FROM (
    SELECT 'not_empty' AS rule, NULL::VARCHAR AS column_name, n::BIGINT AS observed, n > 0 AS passed FROM n
    UNION ALL SELECT 'min_rows', NULL, n, n >= 50000 FROM n WHERE n > 0
    UNION ALL SELECT 'required', c, 0, true FROM n, unnest(['sofifa_id', 'short_name', 'fifa_year', 'overall', 'age']) t(c) WHERE n > 0
    UNION ALL SELECT 'not_null', 'sofifa_id', n_id, n_id = 0 FROM n WHERE n > 0
    UNION ALL SELECT 'not_null', 'short_name', n_name, n_name = 0 FROM n WHERE n > 0
    UNION ALL SELECT 'not_null', 'fifa_year', n_year, n_year = 0 FROM n WHERE n > 0
    UNION ALL SELECT 'range', 'overall', n_range, n_range = 0 FROM n WHERE n > 0
    UNION ALL SELECT 'positive', 'age', n_age, n_age = 0 FROM n WHERE n > 0
)"""

RANGE_OFFENDERS = STACKED_SNAPSHOT_ROWS_CTE + """
SELECT overall, count(*)::BIGINT AS rows FROM history
WHERE overall IS NULL OR overall NOT BETWEEN 1 AND 99 GROUP BY 1"""

_CHECK_COUNTS = STACKED_SNAPSHOT_ROWS_CTE + """,
n AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE sofifa_id IS NULL) AS n_id,
             count(*) FILTER (WHERE short_name IS NULL) AS n_name,
             count(*) FILTER (WHERE fifa_year IS NULL) AS n_year,
             count(*) FILTER (WHERE overall IS NULL OR overall NOT BETWEEN 1 AND 99) AS n_range,
             count(*) FILTER (WHERE age <= 0) AS n_age
      FROM history)
"""

NOT_EMPTY_CHECK = _CHECK_COUNTS + """
SELECT 'not_empty' AS rule, NULL::VARCHAR AS column_name, n::BIGINT AS observed, n > 0 AS passed FROM n"""

MIN_ROWS_CHECK = _CHECK_COUNTS + """
SELECT 'min_rows' AS rule, NULL::VARCHAR AS column_name, n::BIGINT AS observed, n >= 50000 AS passed FROM n"""

REQUIRED_COLUMNS_CHECK = """
SELECT 'required' AS rule, c AS column_name, 0::BIGINT AS observed, true AS passed
FROM unnest(['sofifa_id', 'short_name', 'fifa_year', 'overall', 'age']) t(c)"""

NOT_NULL_CHECK = _CHECK_COUNTS + """
SELECT 'not_null' AS rule, 'sofifa_id' AS column_name, n_id::BIGINT AS observed, n_id = 0 AS passed FROM n
UNION ALL SELECT 'not_null', 'short_name', n_name, n_name = 0 FROM n
UNION ALL SELECT 'not_null', 'fifa_year', n_year, n_year = 0 FROM n"""

RANGE_CHECK = _CHECK_COUNTS + """
SELECT 'range' AS rule, 'overall' AS column_name, n_range::BIGINT AS observed, n_range = 0 AS passed FROM n"""

POSITIVE_CHECK = _CHECK_COUNTS + """
SELECT 'positive' AS rule, 'age' AS column_name, n_age::BIGINT AS observed, n_age = 0 AS passed FROM n"""

RENAMED_HEADER_COLUMNS = STACKED_SNAPSHOT_ROWS_CTE + """
SELECT file_id, CAST(generate_subscripts(names, 1) AS INTEGER) AS position, unnest(names) AS column_name,
       unnest(rn) AS renamed
FROM renamed WHERE names IS NOT NULL"""

_TARGETS = "['sofifa_id', 'short_name', 'overall', 'potential', 'value_eur', 'wage_eur', 'age', 'club_name', " \
           "'nationality_name']"

TARGETS_PRESENT = STACKED_SNAPSHOT_ROWS_CTE + f"""
SELECT file_id,
       list_filter({_TARGETS}, lambda t: list_contains(rn, t)) AS present,
       list_filter(rn, lambda c: NOT list_contains({_TARGETS}, c)) AS dropped
FROM renamed WHERE names IS NOT NULL"""

KEYED_FILES = STACKED_SNAPSHOT_ROWS_CTE + """
SELECT file_id, file_name, coalesce(list_contains(rn, 'sofifa_id'), false) AS kept FROM renamed"""

PADDED_TARGETS = STACKED_SNAPSHOT_ROWS_CTE + f"""
SELECT file_id, list_filter({_TARGETS}, lambda t: NOT list_contains(rn, t)) AS padded FROM kept_files"""

SNAPSHOT_FOLDER_RECORDS = r"""
WITH f AS (
    SELECT file_id, folder, file_name,
           list_transform(
               regexp_extract_all(',' || regexp_replace(header, '^\x{FEFF}', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"') ELSE x END
           ) AS header
    FROM landed_files
    WHERE starts_with(folder, 'raw/players/') AND on_disk AND size_bytes > 0
      AND ends_with(file_name, '.csv')
)
SELECT f.file_id, f.folder, f.file_name, r.record_no, f.header,
       list_transform(
           regexp_extract_all(',' || r.text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                                              '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                                              'nan', 'null'],
                                             CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"')
                                                  THEN replace(x[2:-2], '""', '"') ELSE x END) THEN NULL
                          WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"') ELSE x END
       ) AS fields
FROM file_records r JOIN f USING (file_id)
WHERE r.text <> ''"""

HEADER_CHANGES = STACKED_SNAPSHOT_ROWS_CTE + """,
ordered AS (
    SELECT file_id, folder, file_name, fifa_year, rn,
           lag(rn) OVER (PARTITION BY folder ORDER BY fifa_year NULLS LAST, file_name) AS prev
    FROM kept_files
)
SELECT file_id, folder, file_name, fifa_year,
       coalesce(list_filter(rn, lambda c, i: NOT list_contains(prev, c) AND list_position(rn, c) = i), [])
           AS added,
       coalesce(list_filter(prev, lambda c, i: NOT list_contains(rn, c) AND list_position(prev, c) = i), [])
           AS dropped,
       coalesce(list_sort(rn) = list_sort(prev) AND rn <> prev, false) AS reordered
FROM ordered"""

# What files landed since the middle of 2021 add to the history of the earlier ones, or change in it.
HISTORY_CHANGES = f"""
WITH complete AS ({CONSOLIDATED_HISTORY}),
published AS ({CONSOLIDATED_HISTORY.replace("AND on_disk", "AND on_disk AND landed_at < TIMESTAMP '2021-07-01'")})
SELECT c.*, CASE WHEN p.fifa_year IS NULL AND p.club_name IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM (SELECT * FROM complete EXCEPT SELECT * FROM published) c
LEFT JOIN published p ON c.sofifa_id IS NOT DISTINCT FROM p.sofifa_id
    AND c.fifa_year IS NOT DISTINCT FROM p.fifa_year AND c.club_name = p.club_name"""
