import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.operators import metrics, selection
from tabwright.plans.risk import monitoring
from tabwright.plans.wine import trial_log
from tabwright.runtime.bounds import local_table
from tests.helpers import roc_auc, collect_as_pandas, read_pandas_table

LABELS = list("abcd")


@pytest.fixture(scope="module")
def counts(spark):
    """Return confusion counts in which class c is never predicted and class d never occurs."""
    pairs = [*zip("aaaabbbcc", "aaabbbaab"), ("a", None), (None, "d")]
    return metrics.confusion_counts(
        local_table(spark, pairs, "actual string, predicted string")
    )


def test_macro_rates_use_all_classes_and_macro_f1_uses_observed_classes(counts):
    assert tuple(metrics.summary(counts, LABELS).first()) == pytest.approx(
        (9, 0.555556, 0.354167, 0.816667, 0.412698, 0.486772), abs=1e-6
    )


def test_reports_list_every_class_in_order(counts):
    reports = {
        name: report.collect()
        for name, report in metrics.class_reports(counts, LABELS).items()
    }
    assert reports["confusion_matrix"] == [
        ("real_a", 3, 1, 0, 0),
        ("real_b", 1, 2, 0, 0),
        ("real_c", 1, 1, 0, 0),
        ("real_d", 0, 0, 0, 0),
    ]
    assert [row.specificity for row in reports["class_rates"]] == pytest.approx(
        [0.6, 2 / 3, 1, 1]
    )
    assert [row.entry for row in reports["classification_report"]] == [
        *LABELS,
        "accuracy",
        "macro avg",
        "weighted avg",
    ]


def test_wide_confusion_matrix_matches_long_format(spark, small_dir):
    long_pdf = collect_as_pandas(trial_log.confusion_matrix(spark, small_dir))
    expected = long_pdf.pivot(
        index=[*trial_log.RUN_KEYS, "actual"], columns="predicted", values="n"
    ).sort_index()
    wide_pdf = collect_as_pandas(
        trial_log.confusion_matrix_wide(spark, small_dir)
    ).set_index([*trial_log.RUN_KEYS, "entry"])
    assert list(wide_pdf.columns) == [f"pred_{grade}" for grade in expected.columns]
    assert list(wide_pdf.index) == [
        (*run_key, f"real_{grade}") for *run_key, grade in expected.index
    ]
    np.testing.assert_array_equal(wide_pdf, expected)


def test_approximate_monthly_roc_auc_is_close_to_exact(spark, small_dir):
    score_log = (
        read_pandas_table(small_dir, "risk_score_log")
        .drop_duplicates("score_id")
        .query("actual in (0, 1) and 0 <= score <= 1")
    )
    monthly_groups = dict(
        list(
            score_log.groupby(
                ["model_name", score_log.logged_at.dt.strftime("%Y-%m-01")]
            )
        )
    )
    estimates = monitoring.roc_auc_approx(spark, small_dir).collect()
    assert len(estimates) == len(monthly_groups)
    for row in estimates:
        month_pdf = monthly_groups[row.model_name, str(row.month_start)]
        assert (row.positives, row.negatives) == (
            month_pdf.actual.sum(),
            (month_pdf.actual == 0).sum(),
        )
        exact_auc = (
            roc_auc(month_pdf.actual, month_pdf.score)
            if row.positives and row.negatives
            else None
        )
        assert row.auc_estimate == pytest.approx(exact_auc, abs=0.003)


def test_rank_models_ignores_floating_point_error(spark):
    results = [(1, 0.3, 0.5), (2, 0.1 + 0.2, 0.5), (3, 0.3, 0.6)]
    scores_df = local_table(spark, results, "no int, f1 double, accuracy double")
    assert list(
        collect_as_pandas(
            selection.rank_models(scores_df, ["f1", "accuracy"], "no"), "rank"
        ).no
    ) == [3, 1, 2]


@pytest.mark.parametrize(
    "candidates, expected",
    [
        ([(2, 2.9), (3, 1.6), (3, 2.8)], 1),
        ([(2, 2.9), (3, 1.2), (3, 1.4), (3, 1.4)], 2),
    ],
)
def test_select_exemplar_returns_first_qualifying_row_or_falls_back_to_best(
    spark, candidates, expected
):
    df = local_table(
        spark,
        [(i, *candidate) for i, candidate in enumerate(candidates)],
        "id int, hits int, certainty double",
    )
    exemplar_df = selection.select_exemplar(
        df,
        "id",
        F.col("hits"),
        F.col("certainty"),
        F.expr("hits = 3 AND certainty >= 1.5"),
    )
    assert exemplar_df.first().id == expected
