"""Independent DuckDB reference SQL for the retail preprocessing queries."""

from tabwright.plans.features_sql import standardise_sql, one_hot_encode_sql
from tabwright.plans.retail.transactions import CATEGORICAL, ROLES, STORED_NUMERIC


def _impute_median_sql(column: str, table: str, target: str) -> str:
    median = f"SELECT quantile_cont({column}::DOUBLE, 0.5) FROM {table} WHERE {target} IS NOT NULL AND isfinite({column})"
    return f"CASE WHEN isfinite({column}) THEN {column}::DOUBLE ELSE ({median}) END AS {column}"


def _impute_mode_sql(column: str, table: str, target: str) -> str:
    return f"""coalesce({column}, (
        SELECT {column} FROM {table} WHERE {target} IS NOT NULL AND {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)) AS {column}"""


RETAIL_PREPARE = """
SELECT row_id, gender, city, customer_segment, product_id,
       nullif(original_price, 'NaN'::DOUBLE) AS original_price, nullif(discount_pct, 'NaN'::DOUBLE) AS discount_pct,
       nullif(final_price, 'NaN'::DOUBLE) AS final_price, quantity,
       nullif(purchase_amount, 'NaN'::DOUBLE) AS purchase_amount, purchase_hour, is_weekend, is_black_friday,
       month(bought)::INTEGER AS purchase_month, day(bought)::INTEGER AS purchase_day,
       (isodow(bought) - 1)::INTEGER AS purchase_dayofweek, product_category, payment_method, age_group
FROM (
    SELECT *, CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND purchase_date >= '0001'
                   THEN try_cast(purchase_date AS DATE) END AS bought
    FROM retail_transactions)"""

RETAIL_DATE_LAYOUTS = """
WITH shaped AS (
    SELECT row_id, purchase_date AS d,
           CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'yyyy-MM-dd'
                WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}(:[0-5][0-9]){2}') AND d[12:13] < '24'
                    THEN 'yyyy-MM-dd HH:mm:ss'
                WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'dd/MM/yyyy'
                WHEN regexp_full_match(d, '[0-9]{8}') THEN 'yyyyMMdd' END AS shape,
           CASE WHEN shape = 'dd/MM/yyyy' THEN concat_ws('-', d[7:10], d[4:5], d[1:2])
                WHEN shape = 'yyyyMMdd' THEN concat_ws('-', d[1:4], d[5:6], d[7:8])
                WHEN shape IS NOT NULL THEN d[1:10] END AS iso,
           CASE WHEN iso >= '0001' THEN try_cast(iso AS DATE) END AS bought
    FROM retail_transactions)
SELECT row_id, CASE WHEN bought IS NOT NULL THEN shape END AS layout, month(bought)::INTEGER AS purchase_month,
       day(bought)::INTEGER AS purchase_day, (isodow(bought) - 1)::INTEGER AS purchase_dayofweek
FROM shaped"""

IMPUTE_MEDIAN = f"""
SELECT row_id, {", ".join(_impute_median_sql(name, "retail_transactions", "product_category") for name in STORED_NUMERIC)}
FROM retail_transactions"""

IMPUTE_MODE = f"""
SELECT row_id, {", ".join(_impute_mode_sql(name, "retail_transactions", "product_category") for name in CATEGORICAL)}
FROM retail_transactions"""

ONE_HOT_ENCODE = one_hot_encode_sql(
    "SELECT * FROM retail_transactions",
    "row_id",
    CATEGORICAL,
    "product_category IS NOT NULL",
    first_slot=0,
)

_IMPUTED_TRANSACTIONS = f"""
WITH dated AS MATERIALIZED ({RETAIL_PREPARE})
SELECT row_id, payment_method,
       {", ".join(_impute_median_sql(name, "dated", "payment_method") for name in ROLES.numeric)},
       {", ".join(_impute_mode_sql(name, "dated", "payment_method") for name in CATEGORICAL)}
FROM dated"""
_HAS_PAYMENT_METHOD = "payment_method IS NOT NULL"

RETAIL_FEATURE_MATRIX = one_hot_encode_sql(
    _IMPUTED_TRANSACTIONS,
    ", ".join(
        [
            "row_id",
            *(
                f"{standardise_sql(name, _HAS_PAYMENT_METHOD)} AS {name}"
                for name in ROLES.numeric
            ),
        ]
    ),
    CATEGORICAL,
    _HAS_PAYMENT_METHOD,
    first_slot=11,
)
