"""Independent DuckDB reference SQL for the exact profiling queries."""

from collections.abc import Iterable

from tabwright.plans.profiling import TARGETS_BY_TABLE
from tabwright.plans.raw_files import WINE_COLUMN_TYPES
from tabwright.plans.retail import transactions
from tabwright.plans.retail.transactions_sql import RETAIL_PREPARE
from tabwright.plans.risk import records

_STORED_COLUMNS = {
    "clinical_records": {"record_id": "bigint", **records.COLUMN_TYPES},
    "wine_samples": {"sample_id": "bigint", **WINE_COLUMN_TYPES},
    "retail_transactions": {"row_id": "bigint", **transactions.COLUMN_TYPES},
}


def _missing_count_sql(table: str, columns: Iterable[str]) -> str:
    predicates = (
        (
            f"{name} IS NULL OR isnan({name})"
            if _STORED_COLUMNS[table].get(name) == "double"
            else f"{name} IS NULL"
        )
        for name in columns
    )
    return " + ".join(f"count(*) FILTER ({predicate})" for predicate in predicates)


def _overview_sql(table: str, source: str, features: list[str]) -> str:
    labels = TARGETS_BY_TABLE[table]
    return f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, {len(features)} AS n_features, {len(labels)} AS n_labels,
           {_missing_count_sql(table, features)} AS missing_features, {_missing_count_sql(table, labels)} AS missing_labels
    FROM {source}"""


def _union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(statements)


DATASET_OVERVIEW = _union_all(
    [
        _overview_sql("clinical_records", "clinical_records", list(records.FEATURES)),
        _overview_sql(
            "wine_samples",
            "wine_samples",
            [name for name in WINE_COLUMN_TYPES if name != "quality"],
        ),
        _overview_sql(
            "retail_transactions", f"({RETAIL_PREPARE})", list(transactions.FEATURES)
        ),
    ]
)

MISSING_VALUE_COUNTS = _union_all(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, {_missing_count_sql(table, subset)} AS missing FROM {table}"
    for table, columns in _STORED_COLUMNS.items()
    for name, subset in [*((name, [name]) for name in columns), ("(total)", columns)]
)

CLASS_DISTRIBUTION = _union_all(
    f"""
    SELECT '{target}' AS target, {target}::VARCHAR AS label,
           (row_number() OVER (ORDER BY {target}) - 1)::INTEGER AS label_index, count(*) AS n_rows,
           100.0::DOUBLE * count(*) / (SELECT count(*) FROM {table}) AS percent
    FROM {table} WHERE {target} IS NOT NULL GROUP BY {target}"""
    for table, targets in TARGETS_BY_TABLE.items()
    for target in targets
)

BALANCED_WEIGHTS = _union_all(
    f"""
    SELECT '{target}' AS target, {target}::VARCHAR AS label, count(*) AS class_rows,
           (SELECT count({target}) / count(DISTINCT {target}) FROM {table}) / count(*) AS weight
    FROM {table} WHERE {target} IS NOT NULL GROUP BY {target}"""
    for table in ("wine_samples", "retail_transactions")
    for target in TARGETS_BY_TABLE[table]
)

DISTINCT_VALUES = _union_all(
    f"""
    SELECT '{name}' AS column_name, {name}::VARCHAR AS value, row_number() OVER (ORDER BY {name}) - 1 AS value_index
    FROM {table} WHERE {name} IS NOT NULL GROUP BY {name}"""
    for table, columns in {
        "clinical_records": records.FLAGS,
        "retail_transactions": transactions.CATEGORICAL,
    }.items()
    for name in columns
)

DESCRIBE_NUMERIC = _union_all(
    f"""
    SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM {table}) WHERE isfinite(x)"""
    for table, columns in {
        "clinical_records": records.ROLES.continuous,
        "retail_transactions": transactions.STORED_NUMERIC,
    }.items()
    for name in columns
)

_CLINICAL_VALUES = _union_all(
    f"SELECT '{name}' AS column_name, {name}::DOUBLE AS x FROM clinical_records"
    for name in records.ROLES.continuous
)

IQR_OUTLIERS = f"""
WITH finite AS (SELECT * FROM ({_CLINICAL_VALUES}) WHERE isfinite(x)),
fences AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM finite GROUP BY column_name)
SELECT fences.*, count(*) AS outliers
FROM finite JOIN fences USING (column_name)
WHERE x < lower_fence - 1e-9 OR x > upper_fence + 1e-9
GROUP BY ALL"""
