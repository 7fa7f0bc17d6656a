"""Tests with hand-computed expected values for queries that are otherwise only compared against SQL."""

import math

import pytest

from tabwright.operators import profile
from tabwright.plans.retail import evaluation, transactions
from tabwright.plans.risk import monitoring
from tabwright.runtime.bounds import local_table
from tabwright.sources import exports
from tests.helpers import rows


@pytest.fixture(scope="module")
def table(spark):
    records = [
        (10, 0, 1.5, "b"),
        (9, 0, math.nan, "a"),
        (9, 0, None, "B"),
        (9, 1, 2.0, None),
        (None, 2, 2.0, "a"),
    ]
    return local_table(spark, records, "grade int, died int, size double, kind string")


def test_overview_and_missing_counts(table):
    assert rows(profile.overview(table, ["size", "kind"], ["grade"])) == [
        (5, 2, 1, 3, 1)
    ]
    assert dict(rows(profile.missing_counts(table))) == {
        "grade": 1,
        "died": 0,
        "size": 2,
        "kind": 1,
        "(total)": 4,
    }


def test_class_distribution_uses_native_sort_order_and_percent_of_all_rows(table):
    assert rows(profile.class_distribution(table, ["grade", "kind"])) == [
        ("grade", "10", 1, 1, 20.0),
        ("grade", "9", 0, 3, 60.0),
        ("kind", "B", 0, 1, 20.0),
        ("kind", "a", 1, 2, 40.0),
        ("kind", "b", 2, 1, 20.0),
    ]


def test_balanced_weights_imbalance_ratio_and_distinct_values(table):
    assert rows(profile.balanced_weights(table, ["grade"])) == [
        ("grade", "10", 1, 2.0),
        ("grade", "9", 3, 2 / 3),
    ]
    assert rows(profile.imbalance_ratio(table, "died")) == [(5, 3, 1, 60.0, 20.0, 3.0)]
    assert rows(profile.distinct_values(table, ["grade", "size"])) == [
        ("grade", "10", 1),
        ("grade", "9", 0),
        ("size", "1.5", 0),
        ("size", "2.0", 1),
    ]


def test_required_columns_are_matched_exactly(spark):
    files_df = local_table(
        spark, [(1, '"a",B'), (2, "c,b,a")], "file_id bigint, header_text string"
    )
    lines_df = local_table(
        spark, [(1, "1,2"), (1, ""), (1, "1,2")], "file_id bigint, line_text string"
    )
    assert rows(
        exports.check_headers(files_df, lines_df, {"job": ["c", "a", "b"]})
    ) == [
        (1, "job", False, 2, "b,c", 2),
        (2, "job", True, 0, "", 0),
    ]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write test tables with four valid scores (one duplicated), two trees, and retail models with one known product."""
    directory = tmp_path_factory.mktemp("by-hand")
    targets = transactions.TARGETS
    scores = [
        (1, 1, 1, 0.9),
        (1, 1, 1, 0.9),
        (2, 1, 0, 0.65),
        (3, 2, 1, 0.65),
        (4, 2, 0, 0.1),
        (5, 2, 1, 1.5),
    ]
    nodes = [
        (1, 1, "age", 2, 2),
        (1, 2, "", 2, 0),
        (1, 3, "", 0, 2),
        (2, 1, "sex", 4, 4),
        (2, 2, "age", 3, 1),
    ]
    nodes += [(2, 3, "", 1, 3), (2, 4, "", 3, 0), (2, 5, "", 0, 1)]
    features = [
        ("risk_forest", feature_no, name, "continuous")
        for feature_no, name in enumerate(["sex", "age", "smoking"], 1)
    ]
    features += [(target, 1, "product_id", "categorical") for target in targets]
    weights = [(label, "intercept", "", 0.0) for label in "abc"] + [
        ("b", "product_id", "known", math.log(3))
    ]
    tables = {
        "risk_score_log": (
            [("model", *score) for score in scores],
            "model_name string, score_id bigint, record_id bigint, actual int, score double",
        ),
        "clinical_records": (
            [(1, 1, 0, 0, 0, 0), (2, 0, 0, 0, 0, 7)],
            "record_id bigint, anaemia int, diabetes int, high_blood_pressure int, sex int, smoking int",
        ),
        "saved_forest": (
            [(*node, 0.0) for node in nodes],
            "tree_no int, node_no int, feature string, negatives int, positives int, threshold double",
        ),
        "saved_features": (
            [(*feature, "known") for feature in features],
            "model_name string, feature_no int, feature string, feature_role string, fill_text string",
        ),
        "saved_weights": (
            [(target, *weight) for target in targets for weight in weights],
            "model_name string, class_label string, feature string, category string, weight double",
        ),
        "retail_transactions": (
            [("known", label, None, None) for label in "bba"]
            + [("new", "a", None, None)],
            "product_id string, product_category string, payment_method string, age_group string",
        ),
    }
    for name, rows_and_schema in tables.items():
        local_table(spark, *rows_and_schema).coalesce(1).write.parquet(
            f"{directory}/{name}.parquet"
        )
    return str(directory)


def test_roc_curve_has_one_point_per_distinct_score(spark, data_dir):
    points = [row[1:] for row in rows(monitoring.roc_curve(spark, data_dir))]
    assert points == [
        (1, 0.9, 1, 0, 0.5, 1.0),
        (2, 0.65, 2, 1, 1.0, 0.5),
        (3, 0.1, 2, 2, 1.0, 0.0),
    ]


def test_risk_band_outcomes_include_empty_bands(spark, data_dir):
    bands = [row[1:] for row in rows(monitoring.risk_band_outcomes(spark, data_dir))]
    assert bands == [
        ("high", 3, 2, 75.0, 2 / 3),
        ("low", 1, 0, 25.0, 0.0),
        ("medium", 0, 0, 0.0, 0.0),
    ]


def test_metrics_by_flag_skip_invalid_flag_values(spark, data_dir):
    metrics_by_flag = {
        row[1:3]: row[3:]
        for row in rows(monitoring.risk_metrics_by_flag(spark, data_dir))
    }
    assert len(metrics_by_flag) == 6
    assert (
        metrics_by_flag["anaemia", 1]
        == metrics_by_flag["smoking", 0]
        == (0, 1, 0, 1, 0.5, 1.0, 0.0, 2 / 3, 1.0)
    )
    assert metrics_by_flag["diabetes", 0] == (1, 1, 0, 2, 0.75, 1.0, 0.5, 0.8, 0.875)


def test_metrics_by_product_distinguish_known_and_unseen_products(spark, data_dir):
    # The known product's sigmoid outputs are 1/2, 3/4 and 1/2. For an unseen product, all classes tie and the first is predicted.
    assert rows(evaluation.retail_metrics_by_product(spark, data_dir)) == [
        (
            "product_category",
            "known",
            True,
            3,
            2,
            2 / 3,
            pytest.approx(0.8 * 2 / 3),
            pytest.approx(3 / 7),
        ),
        ("product_category", "new", False, 1, 1, 1.0, 1.0, pytest.approx(1 / 3)),
    ]
