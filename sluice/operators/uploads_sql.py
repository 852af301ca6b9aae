"""Reference SQL (DuckDB) for schema inference and upload loading.

Complete queries over ``landed_files``, ``file_records``, ``target_columns``
and ``load_commits``.  Unlike the Spark code, which judges a record in one
projection over per-table arrays, this SQL explodes records into
(record, target column) pairs and aggregates the reasons back, restating
the rules independently as a test of it.
"""

from sluice.operators.files_sql import FILE_CATALOG_CTE, NULL_TOKENS_LIST

_WS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"

# Per-value type tests and the timestamp of the first fitting layout.
_FITS_LONG = "(regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL)"
_FITS_DOUBLE = r"regexp_full_match({v}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
_FITS_BOOLEAN = "regexp_full_match(lower({v}), 'true|false')"
_HMS = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_LAYOUTS = [
    ("yyyy-MM-dd", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "['%Y-%m-%d']"),
    ("yyyy-MM-dd HH:mm:ss", "[0-9]{4}-[0-9]{2}-[0-9]{2} " + _HMS, "['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']"),
    ("yyyy-MM-ddTHH:mm:ss", "[0-9]{4}-[0-9]{2}-[0-9]{2}T" + _HMS, "['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']"),
    ("M/d/yyyy", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "['%m/%d/%Y']"),
    ("d/M/yyyy", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "['%d/%m/%Y']"),
    ("yyyy/M/d", "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "['%Y/%m/%d']"),
]


def _layout_ts(v: str, regex: str, formats: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '{regex}') THEN try_strptime({v}, {formats}) END"


def _timestamp(v: str) -> str:
    return "coalesce(" + ", ".join(_layout_ts(v, r, f) for _, r, f in _LAYOUTS) + ")"


def _fits(v: str, t: str) -> str:
    return (f"CASE {t} WHEN 'long' THEN {_FITS_LONG.format(v=v)} WHEN 'double' THEN {_FITS_DOUBLE.format(v=v)} "
            f"WHEN 'boolean' THEN {_FITS_BOOLEAN.format(v=v)} WHEN 'timestamp' THEN {_timestamp(v)} IS NOT NULL "
            "ELSE true END")


def _counters(v: str) -> str:
    cols = [
        f"count({v}) AS n_values",
        f"count(*) FILTER (WHERE {_FITS_LONG.format(v=v)}) AS n_long",
        f"count(*) FILTER (WHERE {_FITS_DOUBLE.format(v=v)}) AS n_double",
        f"count(*) FILTER (WHERE {_FITS_BOOLEAN.format(v=v)}) AS n_boolean",
    ]
    cols += [f"count(*) FILTER (WHERE {_layout_ts(v, r, f)} IS NOT NULL) AS n_layout_{i}"
             for i, (_, r, f) in enumerate(_LAYOUTS)]
    return ", ".join(cols)


def _layout_name() -> str:
    whens = " ".join(f"WHEN n_layout_{i} = n_values THEN '{name}'" for i, (name, _, _) in enumerate(_LAYOUTS))
    return f"CASE WHEN n_values = 0 THEN NULL {whens} END"


def _type_name() -> str:
    return (f"CASE WHEN n_values = 0 THEN 'string' WHEN n_long = n_values THEN 'long' "
            f"WHEN n_double = n_values THEN 'double' WHEN n_boolean = n_values THEN 'boolean' "
            f"WHEN ({_layout_name()}) IS NOT NULL THEN 'timestamp' ELSE 'string' END")


# Records of readable files: unquoted fields, header width, normalized names.
_RECORD_FIELDS_CTE = FILE_CATALOG_CTE + rf""",
files AS (
    SELECT * REPLACE (coalesce(names, []) AS names, coalesce(delimiter, ',') AS delimiter),
           list_transform(coalesce(names, []), lambda c: replace(lower(regexp_replace(c, '^{_WS}+|{_WS}+$', '', 'g')), ' ', '_'))
              AS nnames
    FROM named WHERE readable
),
recs AS (
    SELECT r.file_id, r.record_no, f.target_table, f.folder, f.file_name, f.landed_at, f.nnames, f.names,
           list_transform(
               regexp_extract_all(f.delimiter || r.text,
                   CASE f.delimiter WHEN ',' THEN ',("(?:[^"]|"")*"|[^,]*)'
                                    WHEN chr(9) THEN '\t("(?:[^"]|"")*"|[^\t]*)'
                                    WHEN ';' THEN ';("(?:[^"]|"")*"|[^;]*)'
                                    ELSE '\|("(?:[^"]|"")*"|[^|]*)' END, 1),
               lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"') ELSE x END)
               AS fields
    FROM file_records r JOIN files f USING (file_id)
    WHERE r.text <> ''
),
vals AS (
    SELECT *, list_transform(fields, lambda x: CASE WHEN list_contains({NULL_TOKENS_LIST}, x) THEN NULL ELSE x END)
              AS tvals
    FROM recs
)
"""

_FIRST_500 = """
    SELECT * FROM vals QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY record_no) <= 500
"""


def _per_file_types(source: str) -> str:
    return f""",
cells AS (
    SELECT file_id, unnest(range(1, len(tvals) + 1)) AS position, tvals
    FROM ({source}) WHERE len(fields) <= len(names)
),
counters AS (
    SELECT file_id, position, {_counters("tvals[position]")} FROM cells GROUP BY ALL
),
header AS (
    SELECT file_id, CAST(generate_subscripts(nnames, 1) AS INTEGER) AS position, unnest(nnames) AS column_name
    FROM files
),
typed AS (
    SELECT h.file_id, h.position, h.column_name, {_counters_or_zero()}
    FROM header h LEFT JOIN counters c ON c.file_id = h.file_id AND c.position = h.position
)
"""


def _counters_or_zero() -> str:
    names = ["n_values", "n_long", "n_double", "n_boolean"] + [f"n_layout_{i}" for i in range(len(_LAYOUTS))]
    return ", ".join(f"coalesce(c.{n}, 0) AS {n}" for n in names)


INFERRED_COLUMN_TYPES = _RECORD_FIELDS_CTE + _per_file_types("SELECT * FROM vals") + f"""
SELECT file_id, position, column_name, {_type_name()} AS data_type FROM typed"""

INFERRED_COLUMN_TYPES_FIRST_500 = _RECORD_FIELDS_CTE + _per_file_types(_FIRST_500) + f"""
SELECT file_id, position, column_name, {_type_name()} AS data_type FROM typed"""

TEXT_COLUMN_LAYOUTS = _RECORD_FIELDS_CTE + _per_file_types("SELECT * FROM vals") + f"""
SELECT file_id, position, column_name, {_layout_name()} AS layout FROM typed
WHERE n_values > 0 AND n_long < n_values AND n_double < n_values AND n_boolean < n_values"""

# Target schemas: listed tables as listed; unlisted ones inferred over all their files.
_TARGET_SCHEMA_CTE = _RECORD_FIELDS_CTE + f""",
tc AS (SELECT DISTINCT table_name, column_name, position, data_type, nullable, max_length FROM target_columns),
named_tables AS (SELECT DISTINCT target_table AS table_name FROM landed_files WHERE target_table IS NOT NULL),
ufiles AS (SELECT * FROM files WHERE target_table IS NOT NULL AND target_table NOT IN (SELECT table_name FROM tc)),
ucols AS (
    SELECT target_table, landed_at, file_id, generate_subscripts(nnames, 1) AS pos, unnest(nnames) AS column_name
    FROM ufiles
),
uorder AS (
    SELECT target_table, column_name,
           row_number() OVER (PARTITION BY target_table ORDER BY landed_at, file_id, pos) AS rk
    FROM ucols QUALIFY row_number() OVER (PARTITION BY target_table, column_name ORDER BY landed_at, file_id, pos) = 1
),
ucells AS (
    SELECT target_table, nnames[p] AS column_name, tvals[p] AS v
    FROM (SELECT target_table, nnames, tvals, unnest(range(1, len(tvals) + 1)) AS p
          FROM vals WHERE target_table IN (SELECT target_table FROM ufiles) AND len(fields) <= len(names))
),
ucounters AS (SELECT target_table, column_name, {_counters("v")} FROM ucells GROUP BY ALL),
ucoalesced AS (
    SELECT o.target_table, o.column_name, o.rk, {_counters_or_zero()}
    FROM uorder o LEFT JOIN ucounters c USING (target_table, column_name)
),
inferred AS (
    SELECT target_table AS table_name, column_name,
           CAST(row_number() OVER (PARTITION BY target_table ORDER BY rk) AS INTEGER) AS position,
           {_type_name()} AS data_type, true AS nullable, NULL::INTEGER AS max_length
    FROM ucoalesced
),
tschema AS (
    SELECT table_name, column_name, position, data_type, nullable, max_length FROM tc
    WHERE table_name IN (SELECT table_name FROM named_tables)
    UNION ALL SELECT table_name, column_name, position, data_type, nullable, max_length FROM inferred
)
"""

_JUDGED_CTE = _TARGET_SCHEMA_CTE + f""",
ufiles_all AS (SELECT * FROM files WHERE target_table IS NOT NULL),
refused AS (
    SELECT f.file_id, bool_or(NOT list_contains(f.nnames, s.column_name)) AS refused
    FROM ufiles_all f JOIN tschema s ON s.table_name = f.target_table GROUP BY f.file_id
),
urecs AS (
    SELECT v.*, r.refused FROM vals v JOIN refused r USING (file_id)
),
checks AS (
    SELECT u.file_id, u.record_no, s.position, s.column_name, s.data_type,
           u.tvals[list_position(u.nnames, s.column_name)] AS v, s.nullable, s.max_length
    FROM urecs u JOIN tschema s ON s.table_name = u.target_table
    WHERE NOT u.refused AND len(u.fields) <= len(u.names)
),
reasons AS (
    SELECT file_id, record_no,
           list(reason ORDER BY position, kind) FILTER (WHERE reason IS NOT NULL) AS reasons
    FROM (
        SELECT file_id, record_no, position, 1 AS kind,
               CASE WHEN v IS NOT NULL AND NOT ({_fits("v", "data_type")}) THEN 'type:' || column_name END AS reason
        FROM checks
        UNION ALL SELECT file_id, record_no, position, 2,
               CASE WHEN v IS NULL AND NOT nullable THEN 'null:' || column_name END FROM checks
        UNION ALL SELECT file_id, record_no, position, 3,
               CASE WHEN v IS NOT NULL AND max_length IS NOT NULL AND length(v) > max_length
                    THEN 'length:' || column_name END FROM checks
    )
    GROUP BY file_id, record_no
),
judged AS (
    SELECT u.file_id, u.record_no, u.target_table, u.folder, u.file_name,
           CASE WHEN u.refused THEN 'file_refused'
                WHEN len(u.fields) > len(u.names) THEN 'rejected'
                WHEN len(coalesce(r.reasons, [])) > 0 THEN 'rejected' ELSE 'kept' END AS outcome,
           CASE WHEN u.refused THEN []::VARCHAR[]
                WHEN len(u.fields) > len(u.names) THEN ['too_many_fields']
                ELSE coalesce(r.reasons, []::VARCHAR[]) END AS reasons,
           u.tvals, u.nnames
    FROM urecs u LEFT JOIN reasons r USING (file_id, record_no)
),
kept_cells AS (
    SELECT j.target_table, j.file_id, j.record_no, s.position, s.column_name, s.data_type,
           j.tvals[list_position(j.nnames, s.column_name)] AS v
    FROM judged j JOIN tschema s ON s.table_name = j.target_table
    WHERE j.outcome = 'kept'
),
typed_cells AS (
    SELECT *,
           CASE data_type WHEN 'long' THEN CAST(CAST(v AS BIGINT) AS VARCHAR)
                          WHEN 'double' THEN CAST(CAST(v AS DOUBLE) AS VARCHAR)
                          WHEN 'boolean' THEN lower(v)
                          WHEN 'timestamp' THEN CAST({_timestamp("v")} AS VARCHAR)
                          ELSE v END AS typed_text
    FROM kept_cells
)
"""

RECORD_OUTCOMES = _JUDGED_CTE + "SELECT file_id, record_no, target_table, outcome FROM judged"

REJECTED_RECORDS = _JUDGED_CTE + """
SELECT file_id, record_no, target_table, reasons FROM judged WHERE outcome = 'rejected'"""

REJECT_REASON_COUNTS = _JUDGED_CTE + """
SELECT target_table, reason, count(*)::BIGINT AS records
FROM (SELECT DISTINCT file_id, record_no, target_table, unnest(reasons) AS reason FROM judged WHERE outcome = 'rejected')
GROUP BY ALL"""

TARGET_TABLE_SCHEMAS = _JUDGED_CTE + """
SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type, nullable FROM tschema"""

APPENDED_ROWS_PER_FILE = _JUDGED_CTE + """,
per_file AS (SELECT file_id, target_table FROM urecs WHERE NOT refused GROUP BY ALL),
read_files AS (
    SELECT f.file_id, f.target_table FROM ufiles_all f JOIN refused r USING (file_id) WHERE NOT r.refused
)
SELECT f.file_id, f.target_table, count(j.record_no) FILTER (WHERE j.outcome = 'kept')::BIGINT AS rows_appended
FROM read_files f LEFT JOIN judged j USING (file_id) GROUP BY ALL"""

UNCOMMITTED_OUTCOMES = _JUDGED_CTE + """
SELECT file_id, record_no, target_table, outcome FROM judged
WHERE file_id NOT IN (SELECT file_id FROM load_commits)"""

LOADED_COLUMN_PROFILE = _JUDGED_CTE + """,
all_cols AS (SELECT table_name AS target_table, column_name FROM tschema)
SELECT a.target_table, a.column_name,
       count(t.typed_text)::BIGINT AS non_null,
       (count(t.record_no) - count(t.typed_text))::BIGINT AS nulls,
       count(DISTINCT t.typed_text)::BIGINT AS distinct_values
FROM all_cols a LEFT JOIN typed_cells t USING (target_table, column_name)
GROUP BY ALL"""


def _loaded(table: str, columns: list[tuple[str, str]]) -> str:
    def typed(name: str, t: str) -> str:
        v = f"max(v) FILTER (WHERE column_name = '{name}')"
        return {
            "long": f"CAST({v} AS BIGINT)",
            "double": f"CAST({v} AS DOUBLE)",
            "boolean": f"lower({v}) = 'true'",
            "timestamp": _timestamp(v),
            "string": v,
        }[t] + f" AS {name}"

    cols = ", ".join(typed(n, t) for n, t in columns)
    return _JUDGED_CTE + f"""
SELECT {cols} FROM kept_cells WHERE target_table = '{table}' GROUP BY file_id, record_no"""


# Output columns of each loaded table, in target position order.
LOADED_TRANSFERS = _loaded("transfers", [
    ("transfer_id", "long"), ("player_id", "long"), ("from_club", "string"), ("to_club", "string"),
    ("fee_eur", "double"), ("agreed_at", "timestamp"), ("loan", "boolean")])
LOADED_MATCH_EVENTS = _loaded("match_events", [
    ("event_id", "long"), ("match_id", "long"), ("minute", "long"), ("player_id", "long"),
    ("event_type", "string"), ("occurred_at", "timestamp"), ("detail", "string")])
LOADED_CLUB_REGISTRY = _loaded("club_registry", [
    ("club_id", "long"), ("club_name", "string"), ("league", "string"), ("founded", "long"),
    ("city", "string"), ("budget_eur", "double")])
LOADED_STADIUMS = _loaded("stadiums", [
    ("stadium_id", "long"), ("name", "string"), ("city", "string"), ("capacity", "long"),
    ("opened", "timestamp"), ("surface", "string"), ("roof", "boolean")])

# For every id the record that stays when uploads are merged, and how many had that id.
NEWEST_RECORD_PER_ID = _JUDGED_CTE + """,
ids AS (
    SELECT k.target_table, CAST(k.v AS BIGINT) AS row_id, k.file_id, k.record_no, f.landed_at
    FROM kept_cells k JOIN landed_files f USING (file_id)
    WHERE k.v IS NOT NULL AND (k.target_table || '.' || k.column_name)
          IN ('transfers.transfer_id', 'match_events.event_id', 'club_registry.club_id')
)
SELECT target_table, row_id, file_id, record_no, count(*) OVER (PARTITION BY target_table, row_id) AS versions
FROM ids
QUALIFY row_number() OVER (PARTITION BY target_table, row_id ORDER BY landed_at DESC, file_id DESC, record_no DESC) = 1"""

# Rejects that only a length limit kept out load once the limits are gone.
REPLAYED_REJECTS = _JUDGED_CTE + """
SELECT file_id, record_no, target_table,
       CASE WHEN len(list_filter(reasons, lambda r: NOT starts_with(r, 'length:'))) = 0 THEN 'loaded'
            ELSE 'still_rejected' END AS outcome
FROM judged WHERE outcome = 'rejected'"""
