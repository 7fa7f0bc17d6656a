"""Parse JSON scoring requests into model features, with an error reason for each invalid request."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tabwright.functions import sql

FLAG = "flag"
CONTINUOUS = "continuous"
NUMERIC = "numeric"
CATEGORICAL = "categorical"

_IS_NUMBER = "({kind} IN ('BIGINT', 'DOUBLE') OR startswith({kind}, 'DECIMAL'))"

# Maps each feature role to its column type and the validation predicate for its JSON value.
_ROLE_RULES = {
    FLAG: ("int", _IS_NUMBER + " AND {value} IN (0, 1)"),
    CONTINUOUS: ("double", _IS_NUMBER + " AND abs({value}) < double('inf')"),
    NUMERIC: ("double", _IS_NUMBER + " OR {kind} = 'VOID'"),
    CATEGORICAL: ("string", "{kind} IN ('STRING', 'VOID')"),
}


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate on ``request_id`` and ``payload``. Rows sharing an ID are assumed to be identical redeliveries."""
    return requests_df.select("request_id", "payload").distinct()


def parse_requests(
    requests_df: DataFrame, roles: Mapping[str, str], payload_col: str = "payload"
) -> DataFrame:
    """Add ``error`` and one typed column per feature to a batch or streaming DataFrame.

    ``roles`` maps features to roles, in the model's order. A flag must be the number 0 or 1 and a
    continuous feature a finite number; numeric and categorical features are nullable.
    ``error`` is the first that applies of ``malformed``, ``missing:<all missing keys>``,
    ``flag:<first invalid flag>`` and ``value:<first other invalid feature>``. All features are
    null when ``error`` is set.
    """
    input_cols = [sql.quote_identifier(name) for name in requests_df.columns]
    field_exprs = []
    missing_checks = []
    flag_checks = []
    value_checks = []
    feature_exprs = {}
    for index, (name, role) in enumerate(roles.items()):
        (column_type, predicate_template), path = _ROLE_RULES[role], sql.literal(
            f'$[0]["{name}"]'
        )
        type_col = f"_kind{index}"
        value_col = f"_value{index}"
        json_type = "string" if role == CATEGORICAL else "double"
        field_exprs.append(
            f"{sql.let('member', f'variant_get(_json, {path})', 'schema_of_variant(member)')} AS {type_col}"
        )
        field_exprs.append(
            f"try_variant_get(_json, {path}, '{json_type}') AS {value_col}"
        )
        missing_checks.append(f"if({type_col} IS NULL, {sql.literal(name)}, NULL)")
        is_invalid = (
            f"NOT ({predicate_template.format(kind=type_col, value=value_col)})"
        )
        if role == FLAG:
            flag_checks.append((f"flag:{name}", is_invalid))
        else:
            value_checks.append((f"value:{name}", is_invalid))
        feature_exprs[name] = (
            f"cast(if(_error IS NULL, {value_col}, NULL) AS {column_type})"
        )

    missing_sql = (
        f"concat('missing:', nullif(concat_ws(',', {', '.join(missing_checks)}), ''))"
    )
    error_sql = f"if(_is_object, coalesce({missing_sql}, {sql.first_failure(flag_checks + value_checks)}), 'malformed')"
    return (
        _with_parsed_json(requests_df, sql.quote_identifier(payload_col))
        .selectExpr(*input_cols, "_is_object", *field_exprs)
        .selectExpr("*", f"{error_sql} AS _error")
        # The generator blocks predicate pushdown, which would re-parse the JSON for every column reference.
        .selectExpr(
            *input_cols,
            f"inline_outer(array({sql.struct({'error': '_error', **feature_exprs})}))",
        )
    )


def _with_parsed_json(requests_df: DataFrame, payload_col: str) -> DataFrame:
    """Add ``_json``, an array whose first element is the parsed payload, and an ``_is_object`` flag.

    Variants preserve JSON types, distinguishing ``"1"`` from ``1`` and null from a missing key.
    Spark's parser ignores anything after the first value, so the payload is wrapped in an array with
    its hash as a sentinel. The hash is the second element only if there is no trailing content.
    """
    parsed_df = requests_df.selectExpr(
        "*",
        f"try_parse_json(concat('[', {payload_col}, ',', xxhash64({payload_col}), ']')) AS _json",
    )
    is_fully_parsed = (
        f"try_variant_get(_json, '$[1]', 'bigint') = xxhash64({payload_col})"
    )
    return parsed_df.selectExpr(
        "*", rf"{is_fully_parsed} AND {payload_col} RLIKE r'\A\s*[{{]' AS _is_object"
    )
