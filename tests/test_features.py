import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import SparseVector

from tabwright.features import encoding
from tabwright.features.encoding import FeatureEncoder
from tabwright.features.imputers import MedianImputer, ModeImputer
from tabwright.features.preparation import FeatureRoles, build_preprocessor
from tabwright.features.scaling import Standardiser
from tabwright.runtime.bounds import local_table
from tests.helpers import rows


def fit_and_transform(
    spark, estimator, data_type, train_data, test_data, output_col="x"
):
    train_data, test_data = (
        local_table(spark, enumerate(values), f"id int, x {data_type}")
        for values in (train_data, test_data)
    )
    return [
        row[output_col]
        for row in sorted(estimator.fit(train_data).transform(test_data).collect())
    ]


@pytest.mark.parametrize(
    "training, other, expected",
    [
        ([1, 2, 3, np.nan], [1, 4, np.inf, None], [-1.224745, 2.449490, None, None]),
        ([0.1] * 7, [2.1], [2.0]),
        ([None], [1], [None]),
    ],
)
def test_standardiser_uses_population_standard_deviation(
    spark, training, other, expected
):
    assert fit_and_transform(
        spark, Standardiser(inputCols=["x"]), "double", training, other
    ) == pytest.approx(expected)


@pytest.mark.parametrize("exact, median", [(True, 2.5), (False, 2.0)])
def test_imputes_missing_values_with_training_median(spark, exact, median):
    imputer = MedianImputer(inputCols=["x"], exact=exact)
    imputed = fit_and_transform(
        spark, imputer, "double", [1, 2, 3, 4, None, np.nan], [9, None, -np.inf]
    )
    assert imputed == [9, median, median]


def test_mode_imputer_breaks_ties_by_smallest_value(spark):
    imputer = ModeImputer(inputCols=["x"])
    assert fit_and_transform(
        spark, imputer, "string", [*"bbaa", None, None, None], [None, "z", ""]
    ) == ["a", "z", ""]


def test_unseen_category_encodes_as_zero_vector(spark):
    encoder = FeatureEncoder(categoricalCols=["x"])
    vectors = fit_and_transform(
        spark,
        encoder,
        "string",
        ["b", None, "b", "a"],
        ["a", "b", None, "z"],
        "features",
    )
    np.testing.assert_array_equal(vectors, np.eye(4, 3))


def test_feature_roles_are_inferred_from_column_types(spark):
    schema = local_table(
        spark, [], "id int, a decimal(5, 2), b boolean, c string, d tinyint"
    ).schema
    assert FeatureRoles.from_types(schema, ignore=["id"]) == FeatureRoles(
        ("a", "d"), ("b", "c")
    )


def test_reloaded_preprocessor_produces_same_sparse_vectors_without_broadcast(
    spark, tmp_path, monkeypatch, request
):
    monkeypatch.setattr(encoding, "DENSE_SLOTS", 4)
    df = spark.range(120, numPartitions=3).selectExpr(
        "id",
        "nullif(id % 5, 4) AS `a size`",
        "id % 2 AS flag",
        "if(id % 3 = 0, 'hot', nullif(string(id), '1')) AS name",
    )
    roles = FeatureRoles(
        numeric=["a size", "flag"], categorical=["name"], flags=["flag"]
    )
    model = build_preprocessor(roles, fill=True).fit(df.filter("id < 100"))
    expected = rows(model.transform(df))
    slots = {
        row.category: row.slot
        for row in model.stages[-1]
        .slot_names(spark)
        .filter("feature = 'name'")
        .collect()
    }
    for _, size, flag, name, _, vector in expected:
        assert vector == SparseVector(
            2 + len(slots),
            {0: size, 1: flag} | ({slots[name]: 1} if name in slots else {}),
        )

    model.save(str(tmp_path / "preparation"))
    request.getfixturevalue("tiny_limits")
    assert (
        rows(PipelineModel.load(str(tmp_path / "preparation")).transform(df))
        == expected
    )


def test_all_null_categorical_column_adds_no_features_after_imputation(spark):
    df = spark.range(4).selectExpr(
        "double(id) AS x", "string(NULL) AS empty", "string(id % 2) AS kind"
    )
    model = build_preprocessor(FeatureRoles(["x"], ["empty", "kind"]), fill=True).fit(
        df
    )
    assert model.stages[-1].settings.width == 3
    assert set(rows(model.transform(df).select("empty_slot", "kind_slot"))) == {
        (None, 1),
        (None, 2),
    }
