"""Evaluate a hyperparameter search from its prediction log.

A run is keyed by model family, candidate and fold. Fold 0 holds the test set predictions of a
family's final model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators import metrics, selection
from tabwright.runtime.storage import materialise, unique_folder_path
from tabwright.sources.sinks import write_csv, write_table
from tabwright.sources.tables import read_table

TRIAL_LOG = "wine_trial_log"
RUN_KEYS = ["family", "candidate_no", "fold_no"]


def confusion_counts_by_run(trial_log: DataFrame) -> DataFrame:
    """Compute confusion counts per run after deduplicating redelivered trials."""
    valid_df = trial_log.filter("actual IS NOT NULL AND predicted IS NOT NULL")
    return metrics.confusion_counts(
        valid_df.select("trial_id", *RUN_KEYS, "actual", "predicted").distinct(),
        by=RUN_KEYS,
    )


def score_candidates(counts: DataFrame) -> DataFrame:
    """Compute each candidate's mean weighted F1, weighting folds equally regardless of size."""
    return (
        metrics.summary(counts.filter("fold_no > 0"), by=RUN_KEYS)
        .groupBy("family", "candidate_no")
        .agg(
            F.count("*").cast("int").alias("folds"),
            F.sum("n_rows").alias("n_rows"),
            F.avg("f1_weighted").alias("mean_f1_weighted"),
        )
    )


def rank_families(trial_log: DataFrame, counts: DataFrame) -> DataFrame:
    """Rank model families by their test metrics, breaking ties in favour of the one trained first."""
    training_order = trial_log.groupBy("family").agg(
        F.min("trial_id").alias("first_trial")
    )
    test_metrics = metrics.summary(counts.filter("fold_no = 0"), by=["family"]).join(
        training_order, "family"
    )
    return selection.rank_models(test_metrics, selection.RANKING_METRICS, "first_trial")


def run_leaderboard(trial_log: DataFrame, output_dir: str) -> DataFrame:
    """Rank the model families and write their metrics to ``metrics.csv`` in training order."""
    counts = materialise(confusion_counts_by_run(trial_log))
    best_scores = (
        score_candidates(counts)
        .groupBy("family")
        .agg(F.max("mean_f1_weighted").alias("f1_weighted_cv"))
    )
    leaderboard = materialise(
        rank_families(trial_log, counts).join(best_scores, "family", "left")
    )
    metric_cols = ["f1_weighted_cv", "accuracy", "f1_weighted", "f1_macro"]
    write_csv(
        leaderboard.orderBy("first_trial").select("family", *metric_cols),
        f"{output_dir}/metrics.csv",
    )
    return leaderboard.select("family", "rank", *metric_cols)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's zero-filled confusion matrix over all grades, and also write it in wide format."""
    counts, grades = _load_counts_and_grades(spark, data_dir)
    write_table(
        metrics.wide_confusion_matrix(counts, grades, RUN_KEYS),
        f"{unique_folder_path(spark, 'confusion')}/wide",
    )
    return metrics.confusion_matrix(counts, grades, RUN_KEYS)


def confusion_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion matrix with one row per actual grade and one column per predicted grade."""
    return metrics.wide_confusion_matrix(
        *_load_counts_and_grades(spark, data_dir), RUN_KEYS
    )


def one_vs_rest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, true positives, sensitivity and specificity per run and grade."""
    class_metrics = metrics.class_metrics(
        *_load_counts_and_grades(spark, data_dir), RUN_KEYS
    )
    return class_metrics.select(
        *RUN_KEYS, "label", "support", "hits", "sensitivity", "specificity"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run and grade, plus three summary rows per run."""
    return metrics.classification_report(
        *_load_counts_and_grades(spark, data_dir), RUN_KEYS
    )


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with accuracy, macro-averaged rates, and macro and weighted F1."""
    return metrics.summary(*_load_counts_and_grades(spark, data_dir), RUN_KEYS)


def cv_candidate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates within each model family by cross-validation score."""
    scores = score_candidates(
        confusion_counts_by_run(read_table(spark, data_dir, TRIAL_LOG))
    )
    return selection.rank_models(
        scores, ["mean_f1_weighted"], "candidate_no", by=["family"]
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked model families with their best cross-validation scores, and write ``metrics.csv``."""
    return run_leaderboard(
        read_table(spark, data_dir, TRIAL_LOG), unique_folder_path(spark, "leaderboard")
    )


def best_model_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class accuracy (recall) on the test set for the top-ranked model family."""
    counts, grades = _load_counts_and_grades(spark, data_dir)
    best_family = rank_families(read_table(spark, data_dir, TRIAL_LOG), counts).filter(
        "rank = 1"
    )
    best_family_counts = counts.filter("fold_no = 0").join(
        best_family, "family", "left_semi"
    )
    return metrics.class_metrics(best_family_counts, grades, ["family"]).selectExpr(
        "label", "family", "support", "hits", "sensitivity AS class_accuracy"
    )


def _load_counts_and_grades(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list]:
    """Return the confusion counts and distinct grades, materialising the counts to avoid rescanning the log."""
    counts = materialise(
        confusion_counts_by_run(read_table(spark, data_dir, TRIAL_LOG))
    )
    return counts, metrics.label_domain(counts)
