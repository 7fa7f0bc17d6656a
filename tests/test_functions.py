import json
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tabwright.errors import FlagIntegrityError, MissingColumnsError
from tabwright.functions import dates, scores, sql, values
from tabwright.operators import validation
from tabwright.operators.requests import parse_requests
from tabwright.runtime.bounds import local_table

NAN, INF = float("nan"), float("inf")


def evaluate_expression(spark, inputs, input_type, expression):
    return [
        row[0]
        for row in local_table(spark, zip(inputs), f"x {input_type}")
        .select(expression)
        .collect()
    ]


def test_sql_literals_round_trip(spark):
    literals = [
        "it's",
        "back\\slash",
        "${user}",
        "é\n🏠",
        "",
        -(2**63),
        1e-300,
        -0.1,
        -INF,
        True,
        None,
    ]
    assert (
        list(spark.range(1).selectExpr(*map(sql.literal, literals)).first()) == literals
    )


def test_dayofweek_starts_on_monday_and_invalid_dates_are_null(spark):
    date_strings = [
        "2024-11-29",
        "2024-12-01",
        "2024-12-02",
        "2024-02-30",
        "2024-1-2",
        " 2024-11-29",
        "0000-01-01",
        None,
    ]
    weekday = dates.extract_date_parts(dates.parse_date(F.col("x")), "sale")[
        "sale_dayofweek"
    ]
    assert evaluate_expression(spark, date_strings, "string", weekday) == [
        4,
        6,
        0,
        None,
        None,
        None,
        None,
        None,
    ]


def test_parse_date_with_custom_format(spark):
    parsed = dates.parse_date(F.col("x"), "dd/MM/yyyy")
    assert evaluate_expression(spark, ["28/11/2025", "junk"], "string", parsed) == [
        date(2025, 11, 28),
        None,
    ]


def test_to_utc_date_truncates_at_midnight_utc(spark):
    timestamps = [
        datetime(*parts, tzinfo=timezone.utc)
        for parts in [(1969, 12, 31, 23, 59, 59, 5), (2025, 3, 1, 23)]
    ]
    assert evaluate_expression(
        spark, timestamps, "timestamp", dates.to_utc_date("x")
    ) == [date(1969, 12, 31), date(2025, 3, 1)]


def test_risk_band_thresholds_are_inclusive_and_risk_group_threshold_is_exclusive(
    spark,
):
    inputs = [0.34999, 0.35, 0.5, 0.64999, 0.65, None]
    assert evaluate_expression(
        spark, inputs, "double", scores.risk_band(F.col("x"))
    ) == ["low", *["medium"] * 3, "high", None]
    groups = evaluate_expression(spark, inputs, "double", scores.risk_group(F.col("x")))
    assert groups == ["low risk"] * 3 + ["high risk"] * 2 + [None]


def test_round_flag_rounds_half_down(spark):
    assert evaluate_expression(
        spark, [0.49, 0.5, 0.51], "double", values.round_flag("x")
    ) == [0, 0, 1]


def test_safe_divide_returns_zero_for_zero_denominator(spark):
    assert evaluate_expression(
        spark, [4, 0], "int", F.expr(sql.safe_divide("1", "x"))
    ) == [0.25, 0.0]


def test_map_lookup_returns_null_for_unknown_keys(spark):
    lookup_expr = values.map_lookup(F.col("x"), {"a": 1, "b": 2}, "int")
    assert evaluate_expression(spark, ["b", "z", None], "string", lookup_expr) == [
        2,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, ["b"], "string", values.map_lookup(F.col("x"), {}, "int")
    ) == [None]


def test_missing_columns_are_reported_in_sorted_order():
    with pytest.raises(MissingColumnsError, match="Beta, alpha, zeta"):
        validation.require_columns(["beta"], ["zeta", "alpha", "Beta"])


def test_check_flags_reports_first_invalid_flag(spark):
    df = local_table(
        spark,
        [(0, 1), (1.0, 0), (3, 7), (1, 0.5), (None, 2), (NAN, 1)],
        "a double, b double",
    )
    results = validation.check_flags(df, ["a", "b"]).collect()
    assert [row.bad_column for row in results] == [None, None, "a", "b", "a", "a"]
    assert [row.bad_value for row in results[:5]] == [None, None, 3, 0.5, None]


def test_require_binary_flags_rejects_constant_column(spark):
    df = local_table(spark, [(0, 0), (1, 0)], "varied int, constant int")
    validation.require_binary_flags(df, ["varied"])
    with pytest.raises(FlagIntegrityError, match="constant"):
        validation.require_binary_flags(df, ["varied", "constant"])


def test_parse_requests_reports_errors_by_precedence(spark):
    roles = {
        "level": "continuous",
        "on": "flag",
        "size": "numeric",
        "name": "categorical",
    }
    valid_request = {"level": 1.5, "on": 1.0, "size": None, "name": "é"}
    expected = {
        json.dumps(valid_request): None,
        json.dumps(valid_request) + "}": "malformed",
        json.dumps({"On": 1, "size": "big", "name": None}): "missing:level,on",
        json.dumps(valid_request | {"level": None, "on": True}): "flag:on",
        json.dumps(valid_request).replace("1.5", "1e999"): "value:level",
        json.dumps(valid_request | {"name": 7}): "value:name",
    }
    parsed = parse_requests(
        local_table(spark, zip(expected), "payload string"), roles
    ).collect()
    assert {row.payload: row.error for row in parsed} == expected
    assert [row[2:] for row in parsed] == [(1.5, 1, None, "é")] + [(None,) * 4] * 5
