"""Independent DuckDB reference SQL for the queries over raw CSV exports."""

from tabwright.plans.raw_files import REQUIRED_COLUMNS, WINE_COLUMN_TYPES
from tabwright.plans.retail import transactions
from tabwright.plans.risk import records

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("([^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def _cast_field_sql(name: str, dtype: str) -> str:
    text = f"fields[list_position(names, '{name}')]"
    return {
        "string": text,
        "int": f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS INTEGER) END",
        "double": f"CASE WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}') AND isfinite(try_cast({text} AS DOUBLE))"
        f" THEN try_cast({text} AS DOUBLE) END",
        "boolean": f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    }[dtype]


def _cast_columns_sql(column_types: dict[str, str]) -> str:
    return ", ".join(
        f"{_cast_field_sql(name, dtype)} AS {name}"
        for name, dtype in column_types.items()
    )


_FILES_AND_LINES = f"""
files AS (SELECT *, {_fields("header_text")} AS names FROM csv_files),
lines AS MATERIALIZED (
    SELECT file_id, folder, file_name, names, line_id,
           list_transform({_fields("line_text")},
                          lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN f END) AS fields
    FROM csv_lines JOIN files USING (file_id)
    WHERE line_text <> '')"""

_INVALID_NUMBER_CASES = " ".join(
    f"WHEN {name} IS NULL AND fields[list_position(names, '{name}')] IS NOT NULL THEN 'number:{name}'"
    for name in records.COLUMN_TYPES
)

CLINICAL_CSV_INGEST = f"""
WITH {_FILES_AND_LINES},
typed AS (
    SELECT *, {_cast_columns_sql(records.COLUMN_TYPES)} FROM lines WHERE folder = 'clinic' AND file_name LIKE '%.csv'),
judged AS (
    SELECT *, CASE WHEN NOT list_has_all(names, {list(records.COLUMN_TYPES)}) THEN 'header'
                   WHEN len(fields) > len(names) THEN 'too_many_fields'
                   {_INVALID_NUMBER_CASES} END AS error
    FROM typed)
SELECT line_id, file_name, error,
       {", ".join(f"CASE WHEN error IS NULL THEN {name} END AS {name}" for name in records.COLUMN_TYPES)}
FROM judged"""

WINE_CSV_SCAN = f"""
WITH {_FILES_AND_LINES}
SELECT {_cast_columns_sql(WINE_COLUMN_TYPES)}
FROM lines
WHERE folder = 'cellar' AND file_name = 'samples.csv' AND len(fields) <= len(names)"""

RETAIL_CSV_FALLBACK_SCAN = f"""
WITH {_FILES_AND_LINES},
chosen AS (
    SELECT file_id FROM files
    WHERE (folder = 'shop' AND file_name = 'transactions.csv') OR (folder = 'download' AND file_name LIKE '%.csv')
    ORDER BY folder = 'shop' DESC, file_name LIMIT 1)
SELECT folder || '/' || file_name AS source_file, {_cast_columns_sql(transactions.COLUMN_TYPES)}
FROM lines JOIN chosen USING (file_id)
WHERE len(fields) <= len(names)"""

CSV_COLUMN_TYPES = f"""
WITH {_FILES_AND_LINES},
header_columns AS (
    SELECT file_id, generate_subscripts(names, 1)::INTEGER AS column_no, unnest(names) AS column_name
    FROM files WHERE file_name LIKE '%.csv'),
cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
    FROM lines WHERE len(fields) <= len(names)),
inferred AS (
    SELECT file_id, h.column_no, column_name, count(cell) AS filled,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '{_DECIMAL_PATTERN}')) THEN 'double'
                WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
                ELSE 'string' END AS inferred_type
    FROM header_columns h LEFT JOIN cells USING (file_id, column_no)
    GROUP BY file_id, h.column_no, column_name)
SELECT *, CASE WHEN inferred_type IN ('bigint', 'double') THEN 'numeric'
               WHEN inferred_type <> 'empty' THEN 'categorical' END AS column_role
FROM inferred"""

_WORKFLOW_REQUIREMENTS = " UNION ALL ".join(
    f"SELECT *, '{workflow}' AS workflow, {sorted(columns)} AS required FROM files"
    for workflow, columns in REQUIRED_COLUMNS.items()
)

REQUIRED_COLUMNS_CHECK = f"""
WITH {_FILES_AND_LINES},
needs AS ({_WORKFLOW_REQUIREMENTS}),
checked AS (SELECT *, list_filter(required, lambda name: NOT list_contains(names, name)) AS absent FROM needs)
SELECT file_id, workflow, len(absent) = 0 AS accepted, len(absent)::INTEGER AS missing_count,
       coalesce(array_to_string(absent, ','), '') AS missing_columns,
       (SELECT count(*) FROM lines WHERE lines.file_id = checked.file_id) AS data_lines
FROM checked"""
