"""Independent DuckDB reference SQL for the clinical record queries."""

from tabwright.plans.features_sql import standardise_sql
from tabwright.plans.risk.records import FEATURES, FLAGS, ROLES

_SCALED_FEATURES = ", ".join(
    (
        name
        if name in FLAGS
        else f"{standardise_sql(name, 'death_event IN (0, 1)')} AS {name}"
    )
    for name in FEATURES
)
_IS_VALID = " AND ".join(
    [f"{name} IN (0, 1)" for name in (*FLAGS, "death_event")]
    + [f"isfinite({name})" for name in ROLES.continuous]
)
_INVALID_FLAG_CASES = {
    name: f"WHEN {name} IS NULL OR {name} NOT IN (0, 1)" for name in FLAGS
}

VALIDATE_BINARY_ROWS = f"""
SELECT record_id, bad_column IS NULL AS accepted, bad_column, bad_value
FROM (
    SELECT record_id,
           CASE {" ".join(f"{when_clause} THEN '{name}'" for name, when_clause in _INVALID_FLAG_CASES.items())} END AS bad_column,
           CASE {" ".join(f"{when_clause} THEN {name}" for name, when_clause in _INVALID_FLAG_CASES.items())} END AS bad_value
    FROM clinical_records)"""

BINARY_INTEGRITY = "\nUNION ALL\n".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER ({name} = 0) AS zeros, count(*) FILTER ({name} = 1) AS ones,
           count(*) - count({name}) AS nulls, count({name}) - zeros - ones AS other_values,
           zeros > 0 AND ones > 0 AND zeros + ones = count(*) AS passed
    FROM clinical_records""" for name in FLAGS)

IMBALANCE_RATIO = """
SELECT count(*) AS n_rows, count(*) FILTER (death_event = 0) AS negatives,
       count(*) FILTER (death_event = 1) AS positives,
       100 * negatives / nullif(n_rows, 0) AS negative_percent,
       100 * positives / nullif(n_rows, 0) AS positive_percent, negatives / nullif(positives, 0) AS ratio
FROM clinical_records"""

STANDARD_SCALE = f"SELECT record_id, {_SCALED_FEATURES} FROM clinical_records"

# Brute-force search, suitable only for verifying the nearest neighbour join on small tables.
CLASS_NEIGHBOURS = f"""
WITH scaled AS MATERIALIZED (
    SELECT record_id, death_event, {_SCALED_FEATURES} FROM (SELECT * FROM clinical_records WHERE {_IS_VALID})),
pairs AS (
    SELECT a.record_id, death_event, b.record_id AS neighbour_id,
           sqrt({" + ".join(f"(a.{name} - b.{name}) * (a.{name} - b.{name})" for name in FEATURES)}) AS distance
    FROM scaled a JOIN scaled b USING (death_event)
    WHERE a.record_id <> b.record_id)
SELECT record_id,
       row_number() OVER (PARTITION BY record_id ORDER BY round(distance, 9), neighbour_id)::INTEGER AS neighbour_no,
       death_event, neighbour_id, distance
FROM pairs
QUALIFY neighbour_no <= 5"""
