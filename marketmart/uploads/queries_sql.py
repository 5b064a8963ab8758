"""DuckDB SQL reference implementations of the upload load and validation jobs."""

from marketmart.schema import TableSpec
from marketmart.schema.base import EXPORT_FILES, MONEY, ORDER_ITEMS, TIMESTAMP
from marketmart.views_sql import LATEST_REVIEW_ORDERING, count_where

_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^,"\r\n]*)'

# Maps each non-string Spark type to its DuckDB type and a regex for the accepted input format.
_TYPES = {
    "int": ("INT", r"[-+]?\d+"),
    MONEY: ("DECIMAL(10, 2)", r"[-+]?\d+(\.\d+)?"),
    "double": ("DOUBLE", r"[-+]?\d+(\.\d+)?([eE][-+]?\d+)?"),
    TIMESTAMP: ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"),
}


def _cast_field_sql(name: str, data_type: str) -> str:
    text = f"{name}_text"
    if data_type == "string":
        return text
    duckdb_type, pattern = _TYPES[data_type]
    value = f"TRY_CAST({text} AS {duckdb_type})"
    is_in_range = {"double": f"isfinite({value})", TIMESTAMP: f"{text} >= '0001'"}.get(
        data_type, "true"
    )
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {is_in_range} THEN {value} END"


def _parse_file_sql(file: TableSpec) -> str:
    """Build the CTEs ``all_<file>`` (all data records) and ``good_<file>`` (well-formed only)."""
    pattern = ",".join([_FIELD_PATTERN] * len(file.columns))
    unquote_exprs = ", ".join(
        f"""if(raw.{name} LIKE '"%', replace(raw.{name}[2:-2], '""', '"'), nullif(raw.{name}, ''))
            AS {name}_text"""
        for name in file.columns
    )
    cast_exprs = ", ".join(
        f"{_cast_field_sql(name, data_type)} AS {name}"
        for name, data_type in file.columns.items()
    )
    cast_error_cases = " ".join(
        f"WHEN {name}_text IS NOT NULL AND {name} IS NULL THEN '{name}'"
        for name in file.columns
    )
    return f"""all_{file.name} AS (
        SELECT *, CASE {cast_error_cases} END AS column_name,
            CASE WHEN NOT regexp_full_match(record_text, '{pattern}') THEN 'shape'
                WHEN column_name IS NOT NULL THEN 'type' END AS reason
        FROM (SELECT *, {cast_exprs} FROM (SELECT *, {unquote_exprs} FROM (
            SELECT *, regexp_extract(record_text, '^{pattern}$', {list(file.columns)}) AS raw
            FROM csv_records WHERE file_name = '{file.name}' AND record_no <> 0)))),
    good_{file.name} AS (FROM all_{file.name} WHERE reason IS NULL)"""


def _union_all(selects: list[str]) -> str:
    return " UNION ALL ".join(selects)


def _load_source_view(file: TableSpec) -> str:
    return "reduced_reviews" if file.name == "order_reviews" else f"good_{file.name}"


_ALL_RECORDS = _union_all(
    [
        f"""SELECT record_id, upload_id, file_name, record_no, reason, column_name, record_text
        FROM all_{file.name}"""
        for file in EXPORT_FILES
    ]
)
_DUPLICATE_KEYS = _union_all(
    [
        f"""SELECT upload_id, file_name, {file.primary_key[0]} AS key_text,
            {(*file.primary_key, "NULL::INT")[1]} AS key_number, count(*) AS copies
        FROM good_{file.name} WHERE {" AND ".join(f"{c} IS NOT NULL" for c in file.primary_key)}
        GROUP BY ALL HAVING count(*) > 1""" for file in EXPORT_FILES if file.primary_key
    ]
)
_COLUMN_VIOLATIONS = _union_all(
    [
        f"""SELECT upload_id, file_name, '{column}' AS column_name, '{rule}' AS "rule",
            {count_where(is_violation)} AS bad_rows, count(*) AS checked_rows
        FROM good_{file.name} GROUP BY upload_id, file_name HAVING bad_rows > 0"""
        for file in EXPORT_FILES
        for column, rule, is_violation in [
            *((c, "not_null", f"{c} IS NULL") for c in file.required_columns),
            *(
                (c, "max_length", f"length(rtrim({c}, ' ')) > 2")
                for c in file.max_length
            ),
        ]
    ]
)
_ORPHAN_COUNTS = _union_all(
    [f"""SELECT upload_id, '{file.name}' AS file_name, '{key.name}' AS constraint_name,
            count(wanted) AS checked_rows, {count_where("NOT is_found")} AS orphan_rows,
            count(DISTINCT wanted) FILTER (WHERE NOT is_found) AS orphan_keys
        FROM uploads LEFT JOIN (
            SELECT upload_id, {key.column} AS wanted, EXISTS (FROM good_{key.parent} AS p
                WHERE p.upload_id = c.upload_id AND p.{key.column} = c.{key.column}) AS is_found
            FROM {_load_source_view(file)} AS c WHERE wanted IS NOT NULL) USING (upload_id)
        GROUP BY upload_id""" for file in EXPORT_FILES for key in file.foreign_keys]
)
_STORED_ROWS = _union_all(
    [f"SELECT upload_id FROM {_load_source_view(file)}" for file in EXPORT_FILES]
)

UPLOAD_VIEWS = f"""WITH {", ".join(map(_parse_file_sql, EXPORT_FILES))},
all_records AS ({_ALL_RECORDS}),
uploads AS (SELECT DISTINCT upload_id FROM csv_records),
reduced_reviews AS (
    FROM good_order_reviews QUALIFY review_id IS NULL
        OR row_number() OVER (PARTITION BY upload_id, review_id ORDER BY {LATEST_REVIEW_ORDERING}) = 1)
"""

CSV_MALFORMED_QUARANTINE = f"{UPLOAD_VIEWS} FROM all_records WHERE reason IS NOT NULL"

CSV_TYPED_LOAD = f"""{UPLOAD_VIEWS}
SELECT upload_id, record_no, {", ".join(ORDER_ITEMS.columns)} FROM all_order_items
QUALIFY count(reason) OVER (PARTITION BY upload_id) = 0"""

CHECK_UNIQUE_KEYS = UPLOAD_VIEWS + _DUPLICATE_KEYS

CHECK_COLUMN_RULES = UPLOAD_VIEWS + _COLUMN_VIOLATIONS

CHECK_FOREIGN_KEYS = (
    f"{UPLOAD_VIEWS} SELECT * EXCLUDE (file_name) FROM ({_ORPHAN_COUNTS})"
)

CSV_UPLOAD_GATE = f"""{UPLOAD_VIEWS},
faults AS (
    SELECT upload_id, file_name, 1 AS stage
    FROM (SELECT upload_id, unnest({[file.name for file in EXPORT_FILES]}) AS file_name FROM uploads
        EXCEPT SELECT upload_id, file_name FROM csv_records)
    UNION SELECT upload_id, file_name, 2 FROM all_records WHERE reason IS NOT NULL
    UNION SELECT upload_id, file_name, 2 FROM ({_DUPLICATE_KEYS})
    UNION SELECT upload_id, file_name, 2 FROM ({_COLUMN_VIOLATIONS})
    UNION SELECT upload_id, file_name, 3 FROM ({_ORPHAN_COUNTS}) WHERE orphan_rows > 0),
refusals AS (
    SELECT upload_id, stage, string_agg(file_name, ',' ORDER BY file_name) AS failed_files
    FROM faults GROUP BY upload_id, stage QUALIFY stage = min(stage) OVER (PARTITION BY upload_id))
SELECT upload_id, ifnull(['missing_files', 'load_failed', 'orphans'][stage], 'loaded') AS verdict,
    failed_files, if(stage IS NULL, ifnull(stored, 0), 0) AS rows_loaded
FROM uploads LEFT JOIN refusals USING (upload_id)
LEFT JOIN (SELECT upload_id, count(*) AS stored FROM ({_STORED_ROWS}) GROUP BY ALL)
    USING (upload_id)"""

INGEST_SUMMARY = f"""{UPLOAD_VIEWS}
SELECT upload_id, file_name, count(*) - count(reason) AS staged_rows,
    count(reason) AS quarantined_rows,
    min(record_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_record
FROM all_records GROUP BY ALL"""
