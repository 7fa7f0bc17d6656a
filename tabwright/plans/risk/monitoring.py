"""Evaluate deployed risk models using logged scores and observed outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions import sql
from tabwright.functions.dates import to_utc_date
from tabwright.functions.scores import RISK_BANDS, predicted_class, risk_band
from tabwright.operators import metrics, roc
from tabwright.operators.joins import lookup_join
from tabwright.operators.profile import aggregate_rows
from tabwright.plans.risk import records
from tabwright.runtime import bounds
from tabwright.sources.tables import read_table

SCORE_LOG = "risk_score_log"


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the rows with an outcome of 0 or 1 and a score in [0, 1]."""
    return score_log.filter(F.col("actual").isin(0, 1) & F.col("score").between(0, 1))


def deduplicate_valid_scores(score_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate valid scores. Redelivered rows are exact duplicates, so only the required columns are compared."""
    return (
        filter_valid_scores(score_log)
        .select("score_id", "model_name", "actual", "score", *extra_cols)
        .distinct()
        .drop("score_id")
    )


def outcome_counts(scores: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute confusion counts and binary metrics per group, treating scores above 0.5 as predicted deaths."""
    counts = metrics.confusion_counts(
        scores, predicted=predicted_class(F.col("score")), by=group_cols
    )
    return metrics.binary_metrics(counts, group_cols)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, sensitivity, specificity and F1 per model."""
    return outcome_counts(
        deduplicate_valid_scores(read_table(spark, data_dir, SCORE_LOG)), ["model_name"]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model."""
    return roc.roc_auc(
        deduplicate_valid_scores(read_table(spark, data_dir, SCORE_LOG)), ["model_name"]
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per model and UTC month without sorting the scores."""
    score_log = read_table(spark, data_dir, SCORE_LOG).withColumn(
        "month_start", F.trunc(to_utc_date("logged_at"), "month")
    )
    return roc.approx_roc_auc(
        deduplicate_valid_scores(score_log, "month_start"),
        ["model_name", "month_start"],
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's sensitivity and specificity at every threshold, for threshold selection."""
    return roc.roc_curve(
        deduplicate_valid_scores(read_table(spark, data_dir, SCORE_LOG)), ["model_name"]
    )


def risk_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's score distribution and observed deaths across the three risk bands."""

    def build_band_aggregates(band: str) -> dict[str, str]:
        n_rows = f"count_if(band = '{band}')"
        deaths = f"count_if(band = '{band}' AND actual = 1)"
        return {
            "risk_band": sql.literal(band),
            "n_rows": n_rows,
            "deaths": deaths,
            "percent": f"100D * {n_rows} / count(*)",
            "death_rate": sql.safe_divide(deaths, n_rows),
        }

    banded_scores = deduplicate_valid_scores(
        read_table(spark, data_dir, SCORE_LOG)
    ).withColumn("band", risk_band(F.col("score")))
    return aggregate_rows(
        banded_scores, map(build_band_aggregates, RISK_BANDS), by=["model_name"]
    )


def risk_metrics_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's binary metrics and exact ROC AUC for patients with and without each clinical flag."""
    score_log = read_table(spark, data_dir, SCORE_LOG).filter(
        F.col(records.KEY).isNotNull()
    )
    flags = read_table(spark, data_dir, records.TABLE).select(
        records.KEY, *records.FLAGS
    )
    joined = lookup_join(
        deduplicate_valid_scores(score_log, records.KEY),
        flags,
        records.KEY,
        bounds.measure_size_bytes(flags),
        keys=score_log,
    )
    scores_by_flag = joined.unpivot(
        ["model_name", "actual", "score"], list(records.FLAGS), "flag", "flag_value"
    )

    # AUC already requires per-score counts, so reuse them to derive the confusion counts.
    predicted = predicted_class(F.col("score"))
    cell_counts = [
        F.col(count_col) * indicator
        for count_col in ("negatives", "positives")
        for indicator in (1 - predicted, predicted)
    ]
    confusion_aggs = [
        F.sum(cell_count).alias(name)
        for name, cell_count in zip(metrics.OUTCOMES, cell_counts)
    ]
    group_cols = ["model_name", "flag", "flag_value"]
    flag_metrics = metrics.with_binary_rates(
        roc.roc_auc(
            scores_by_flag.filter("flag_value IN (0, 1)"), group_cols, confusion_aggs
        )
    )
    return flag_metrics.select(
        *group_cols,
        *metrics.OUTCOMES,
        "accuracy",
        "sensitivity",
        "specificity",
        "f1",
        "auc",
    )
