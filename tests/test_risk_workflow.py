import numpy as np
import pandas as pd
import pytest
from tabwright.plans.risk import records, training
from tabwright.runtime.bounds import local_table
from tabwright.sources.tables import read_table
from tests.helpers import (
    roc_auc,
    assert_interpolated,
    assert_stratified,
    collect_as_pandas,
    rows,
    read_pandas_table,
)


def test_training_set_is_balanced_without_test_set_leakage(spark, small_dir):
    pdf = collect_as_pandas(training.risk_training_set(spark, small_dir))
    original = pdf[~pdf.synthetic].set_index("row_no")
    synthetic = pdf[pdf.synthetic]
    assert_stratified(original.death_event, original.side == "test", 4)
    assert pdf[pdf.side == "train"].death_event.mean() == 0.5
    assert sorted(synthetic.row_no) == list(range(1, len(synthetic) + 1))

    raw = (
        read_pandas_table(small_dir, "clinical_records")
        .set_index("record_id")
        .loc[original.index, records.ROLES.continuous]
    )
    raw_train = raw[original.side == "train"]
    np.testing.assert_allclose(
        original[raw.columns],
        (raw - raw_train.mean()) / raw_train.std(ddof=0),
        atol=1e-9,
    )
    assert_interpolated(
        synthetic,
        original[original.side == "train"],
        "death_event",
        pd.Series(1.0, records.FEATURES),
        records.FLAGS,
    )


def test_random_forest_meets_auc_threshold_on_test_set(spark, learnable_dir):
    scored_pdf = collect_as_pandas(training.risk_random_forest(spark, learnable_dir))
    test_pdf = scored_pdf[scored_pdf.side == "test"]
    assert_stratified(scored_pdf.death_event, scored_pdf.side == "test", 4)
    assert (scored_pdf.predicted == (scored_pdf.score > 0.5)).all()
    assert roc_auc(test_pdf.death_event, test_pdf.score) > 0.75


def test_feature_importance_ranks_informative_features_highest(spark, learnable_dir):
    importances = collect_as_pandas(
        training.forest_feature_importance(spark, learnable_dir), "rank"
    ).set_index("feature")
    assert (
        importances.importance.sum() == pytest.approx(1)
        and importances.importance.is_monotonic_decreasing
    )
    assert importances.index[0] == "followup_days"
    assert (
        importances["rank"][["ejection_fraction", "serum_creatinine"]].max()
        < importances["rank"][list(records.FLAGS)].min()
    )


def test_outcome_report_matches_hand_computed_values(spark):
    counts_df = local_table(
        spark, [(0, 0, 6), (0, 1, 2), (1, 1, 2)], "actual int, predicted int, n bigint"
    )
    report = {
        row.entry: row[1:]
        for row in training.outcome_report(counts_df, {0: "lived", 1: "died"}).collect()
    }
    assert report == {
        "lived": (0, 8, 6, 2, 1, 0.75, pytest.approx(6 / 7)),
        "died": (1, 2, 0, 2, 0.5, 1, pytest.approx(2 / 3)),
        "accuracy": (None, 10, None, None, None, None, 0.8),
        "macro avg": (None, 10, None, None, 0.75, 0.875, pytest.approx(16 / 21)),
        "weighted avg": (None, 10, None, None, 0.9, 0.8, pytest.approx(86 / 105)),
    }


@pytest.mark.slow
def test_training_job_end_to_end(spark, learnable_dir):
    summary = training.risk_training_job(spark, learnable_dir).first()
    assert summary.tn + summary.fp + summary.fn + summary.tp == summary.test_rows
    assert summary.balanced_rows % 2 == 0 and summary.balanced_rows > summary.train_rows
    assert summary.roc_auc > 0.75


@pytest.mark.slow
def test_random_search_validates_each_original_record_once(spark, learnable_dir):
    trials = collect_as_pandas(
        training.risk_random_search(spark, learnable_dir), "rank"
    )
    assert (
        len(
            trials.drop_duplicates(
                ["trees", "max_depth", "min_split", "min_leaf", "criterion"]
            )
        )
        == 20
    )
    assert set(trials.validated_rows) == {
        records.load_valid_records(spark, learnable_dir).count()
    }
    np.testing.assert_allclose(
        np.stack(trials.fold_scores).reshape(20, 5).mean(axis=1), trials.mean_score
    )
    assert trials.mean_score.is_monotonic_decreasing and trials.mean_score[0] > 0.5
