"""DuckDB SQL for parsing scoring requests, shared by the risk and retail reference queries."""


def parse_requests_sql(table: str, model_name: str) -> str:
    """Build CTEs that parse and validate a table of scoring requests.

    ``verdicts`` contains each request's ``id`` and ``error``. ``inputs`` contains the ``number`` or
    ``text`` value of each ``feature`` in the valid requests.
    """
    return f"""
objects AS (
    SELECT DISTINCT request_id AS id,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM {table}),
expected AS (
    SELECT id, body, unnest(
        (SELECT list({{'feature': feature, 'feature_no': feature_no, 'role': feature_role}})
         FROM saved_features WHERE model_name = '{model_name}'), recursive := true)
    FROM objects),
members AS MATERIALIZED (
    SELECT id, body IS NULL AS malformed, feature, feature_no, role,
           json_type(body, '$.' || feature) AS kind, json_extract_string(body, '$.' || feature) AS text,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(text AS DOUBLE) END AS number,
           coalesce(CASE role WHEN 'flag' THEN number IN (0, 1)
                              WHEN 'continuous' THEN isfinite(number)
                              WHEN 'numeric' THEN kind = 'NULL' OR number IS NOT NULL
                              ELSE kind IN ('NULL', 'VARCHAR') END, false) AS acceptable
    FROM expected),
verdicts AS MATERIALIZED (
    SELECT id, coalesce(
        CASE WHEN bool_or(malformed) THEN 'malformed' END,
        'missing:' || string_agg(feature, ',' ORDER BY feature_no) FILTER (kind IS NULL),
        'flag:' || arg_min(feature, feature_no) FILTER (role = 'flag' AND NOT acceptable),
        'value:' || arg_min(feature, feature_no) FILTER (NOT acceptable)) AS error
    FROM members GROUP BY id),
inputs AS (SELECT id, feature, number, text FROM members JOIN verdicts USING (id) WHERE error IS NULL)"""
