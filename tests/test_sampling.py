import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabwright.operators import sampling
from tabwright.plans import profiling
from tabwright.plans.retail import transactions
from tabwright.plans.wine import samples
from tests.helpers import assert_stratified, collect_as_pandas, rows, read_pandas_table


def create_labelled_range(spark, num_rows, label_expr):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id", f"{label_expr} AS label"
    )


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=12), st.fractions(0, 1))
def test_quotas_sum_to_sample_size_and_are_proportional_within_one_row(
    class_sizes, fraction
):
    sample_size = int(sum(class_sizes) * fraction)
    quotas = sampling.proportional_quotas(dict(enumerate(class_sizes)), sample_size)
    assert sum(quotas.values()) == sample_size
    assert all(
        abs(quotas[i] * sum(class_sizes) - size * sample_size) < sum(class_sizes)
        for i, size in enumerate(class_sizes)
    )


def test_quota_ties_are_broken_by_class_order():
    assert sampling.proportional_quotas({3: 2, 9: 2}, 3) == {3: 2, 9: 1}


def test_split_sizes_match_quotas_exactly(spark):
    df = create_labelled_range(
        spark,
        302,
        "CASE WHEN id < 203 THEN 0 WHEN id < 299 THEN 1 WHEN id = 299 THEN 2 END",
    )
    split_counts_df = df.groupBy(
        "label", sampling.stratified_split(df, "label", "id").side
    ).count()
    assert rows(split_counts_df) == [
        (0, "test", 51),
        (0, "train", 152),
        (1, "test", 24),
        (1, "train", 72),
        (2, "excluded", 1),
        (None, "excluded", 2),
    ]


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = create_labelled_range(spark, 20_000, "id % 7 = 0")

    def get_test_ids(source_df, seed):
        split_col = sampling.stratified_split(source_df, "label", "id", seed=seed).side
        return set(collect_as_pandas(source_df.where(split_col == "test")).id)

    baseline_ids = get_test_ids(df, 42)
    assert baseline_ids == get_test_ids(df.orderBy(F.desc("id")).repartition(5), 42)
    assert len(baseline_ids & get_test_ids(df, 43)) == pytest.approx(1_250, abs=150)
    assert sum(baseline_ids) / len(baseline_ids) == pytest.approx(10_000, abs=300)


def test_split_excludes_all_rows_when_all_labels_are_null(spark):
    df = create_labelled_range(spark, 3, "string(NULL)")
    assert rows(
        df.select(sampling.stratified_split(df, "label", "id").side).distinct()
    ) == [("excluded",)]


def test_wine_split_sizes_match_reported_quotas(spark, small_dir):
    split_pdf = collect_as_pandas(samples.stratified_split(spark, small_dir))
    assert len(split_pdf) == len(read_pandas_table(small_dir, "wine_samples"))
    assert (
        (split_pdf.side == "excluded")
        == ~(split_pdf.groupby("quality").side.transform("size") > 1)
    ).all()
    included_pdf = split_pdf[split_pdf.side != "excluded"]
    assert_stratified(included_pdf.quality, included_pdf.side == "test", 4)
    for split in ("train", "test"):
        assert (
            (included_pdf.side == split).groupby(included_pdf.quality).transform("sum")
            == included_pdf[f"class_{split}_rows"]
        ).all()


def test_each_retail_target_is_split_independently(spark, small_dir):
    split_pdf = collect_as_pandas(transactions.multi_target_split(spark, small_dir))
    for _, target_pdf in split_pdf[split_pdf.side != "excluded"].groupby("target"):
        train_val_pdf = target_pdf[target_pdf.side != "test"]
        assert_stratified(target_pdf.label, target_pdf.side == "test", 4)
        assert_stratified(train_val_pdf.label, train_val_pdf.side == "validation", 10)
        assert set(target_pdf.test_rows) == {(target_pdf.side == "test").sum()}
        assert set(target_pdf.validation_rows) == {
            (target_pdf.side == "validation").sum()
        }
    assert (split_pdf.groupby("row_id").side.nunique() > 1).mean() > 0.5


def test_fold_sizes_are_balanced_overall_and_per_class(spark, small_dir):
    fold_assignments = collect_as_pandas(
        profiling.stratified_kfold(spark, small_dir), "source_id"
    )
    for table_name, num_folds in {"clinical_records": 5, "wine_samples": 3}.items():
        pdf = fold_assignments[fold_assignments.table_name == table_name]
        fold_sizes = pdf.groupby(["label", "fold_no"]).size().unstack(fill_value=0)
        assert list(fold_sizes.columns) == list(range(1, num_folds + 1))
        assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
        assert fold_sizes.sum().max() - fold_sizes.sum().min() <= 1
        assert (pdf.groupby("label").fold_no.diff() == 0).mean() == pytest.approx(
            1 / num_folds, abs=0.1
        )


def test_split_excludes_thousands_of_singleton_classes(spark):
    df = spark.range(5_100).selectExpr(
        "id", "if(id < 100, string(id % 2), concat('misspelt ', id)) AS label"
    )
    split_counts_df = df.groupBy(
        sampling.stratified_split(df, "label", "id").side
    ).count()
    assert dict(split_counts_df.collect()) == {
        "excluded": 5_000,
        "train": 75,
        "test": 25,
    }
