import numpy as np
import pytest

from tabwright.operators import quantiles
from tabwright.plans import profiling
from tabwright.plans.retail import transactions
from tabwright.runtime.bounds import local_table
from tests.helpers import (
    assert_near_quantile,
    collect_as_pandas,
    rows,
    read_pandas_table,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def test_describe_ignores_non_finite_values_and_interpolates_quantiles(spark):
    data = [
        (1, 5, None),
        (2, None, None),
        (3, None, None),
        (4, None, None),
        (np.nan, np.inf, np.nan),
    ]
    df = local_table(spark, data, "`a b.c` double, single double, empty double")
    assert rows(quantiles.describe(df, df.columns)) == [
        ("a b.c", 4, 2.5, pytest.approx(1.2909944), 1.0, 1.75, 2.5, 3.25, 4.0),
        ("empty", 0, *[None] * 7),
        ("single", 1, 5.0, None, *[5.0] * 5),
    ]


def test_exact_quantiles_match_numpy_on_skewed_data(spark, tiny_limits):
    rng = np.random.default_rng(1)
    columns = {
        "one_bucket": 1e9 + rng.random(500),
        "vast": rng.normal(size=500) * 10.0 ** rng.integers(-300, 300, 500),
        "hot_zero": np.where(rng.random(500) < 0.4, -0.0, rng.normal(size=500)),
    }
    df = local_table(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    probabilities = [0, 0.1, 0.25, 0.5, 0.999, 1]
    for name, actual in quantiles.exact_quantiles(
        df, list(columns), probabilities
    ).items():
        np.testing.assert_allclose(
            actual, np.quantile(columns[name], probabilities), rtol=1e-13
        )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = local_table(
        spark, zip([1, 2, 3, 4, 7], [1, 2, 3, 4, 8]), "on_fence int, beyond int"
    )
    outlier_counts_df = quantiles.iqr_outliers(df, df.columns).select(
        "column_name", "upper_fence", "outliers"
    )
    assert rows(outlier_counts_df) == [("beyond", 7.0, 1), ("on_fence", 7.0, 0)]


def test_approximate_summary_statistics_per_product(spark, small_dir):
    pdf = read_pandas_table(small_dir, "retail_transactions")
    groups = {
        ("all", ""): pdf,
        **{
            ("product", product): group_pdf
            for product, group_pdf in pdf.groupby("product_id")
        },
    }
    finite_values = {
        (*group_key, name): group_pdf[name][np.isfinite(group_pdf[name])]
        for group_key, group_pdf in groups.items()
        for name in transactions.STORED_NUMERIC
    }
    stats_by_group = {
        row[:3]: row
        for row in profiling.describe_numeric_approx(spark, small_dir).collect()
    }
    assert stats_by_group.keys() == {
        group_key for group_key, values in finite_values.items() if len(values)
    }
    for group_key, row in stats_by_group.items():
        values = finite_values[group_key].to_numpy()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.mean == pytest.approx(values.mean())
        assert row.std == (
            pytest.approx(values.std(ddof=1), abs=1e-9) if len(values) > 1 else None
        )
        for name, p in QUARTILES.items():
            assert_near_quantile(row[name], values, p)


def test_approximate_iqr_fences_have_exact_outlier_counts(spark, learnable_dir):
    pdf = read_pandas_table(learnable_dir, "retail_transactions")
    outlier_counts_df = profiling.iqr_outliers_approx(spark, learnable_dir)
    stats_by_column = {row.column_name: row for row in outlier_counts_df.collect()}
    for name in transactions.STORED_NUMERIC:
        row, values = stats_by_column[name], pdf[name][np.isfinite(pdf[name])]
        assert_near_quantile(row.q1, values, 0.25)
        assert_near_quantile(row.q3, values, 0.75)
        fence_offset = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - fence_offset,
            row.q3 + fence_offset,
        )
        assert row.outliers == (~values.between(row.lower_fence, row.upper_fence)).sum()


def test_approximate_medians_per_target(spark, small_dir):
    pdf = collect_as_pandas(transactions.retail_prepare(spark, small_dir))
    imputation_stats = transactions.impute_median_approx(spark, small_dir).collect()
    assert len(imputation_stats) == 33
    for row in imputation_stats:
        values = pdf.loc[pdf[row.target].notna(), row.feature]
        assert (row.n, row.missing) == (
            np.isfinite(values).sum(),
            (~np.isfinite(values)).sum(),
        )
        assert_near_quantile(row.fill_value, values, 0.5)


def test_distinct_counts_are_within_five_percent(spark, learnable_dir):
    pdf = read_pandas_table(learnable_dir, "retail_transactions")
    distinct_counts = profiling.distinct_counts_approx(spark, learnable_dir).collect()
    assert len(distinct_counts) == 10
    for name, non_null_count, estimate in distinct_counts:
        assert non_null_count == pdf[name].count()
        assert estimate == pytest.approx(pdf[name].nunique(), rel=0.05)
