"""Tests for the output files that validation and evaluation jobs write in addition to returning rows."""

import pandas as pd

from tabwright.plans.retail import evaluation, transactions
from tabwright.plans.wine import trial_log
from tabwright.runtime.bounds import local_table
from tabwright.sources.tables import read_table
from tests.helpers import collect_as_pandas, rows


def test_metrics_file_and_leaderboard_ties_follow_training_order(spark, tmp_path):
    trials = [
        (1, "weak", 0, 0, 5, 6),
        (2, "strong", 0, 0, 5, 5),
        (3, "equally strong", 0, 0, 5, 5),
    ]
    schema = "trial_id bigint, family string, candidate_no int, fold_no int, actual int, predicted int"
    leaderboard_df = trial_log.run_leaderboard(
        local_table(spark, trials, schema), str(tmp_path)
    )
    assert list(collect_as_pandas(leaderboard_df, "rank").family) == [
        "strong",
        "equally strong",
        "weak",
    ]
    assert list(pd.read_csv(tmp_path / "metrics.csv").family) == [
        "weak",
        "strong",
        "equally strong",
    ]


def test_retail_metrics_file_follows_target_order(spark, small_dir, tmp_path):
    summary_df = evaluation.run_evaluation(
        read_table(spark, small_dir, transactions.TABLE), small_dir, str(tmp_path)
    )
    expected = (
        collect_as_pandas(summary_df)
        .set_index("target")
        .loc[list(transactions.TARGETS)]
    )
    pd.testing.assert_frame_equal(
        pd.read_csv(tmp_path / "metrics.csv", index_col="target"), expected
    )
