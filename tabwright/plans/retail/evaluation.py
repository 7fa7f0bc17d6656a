"""Evaluate the saved retail models on labelled transactions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.values import column, index_of
from tabwright.learners.logistic_model import scores_of
from tabwright.operators import metrics
from tabwright.plans.retail import inference, transactions
from tabwright.runtime.storage import materialise, unique_folder_path
from tabwright.sources.bundles import Bundle
from tabwright.sources.sinks import write_csv
from tabwright.sources.tables import read_table


def predict_outcomes(df: DataFrame, bundle: Bundle) -> DataFrame:
    """Return one row per labelled transaction and target, with its ``actual`` and ``predicted`` labels."""

    def build_outcome_columns(target: str) -> list[Column]:
        scores = scores_of(target)
        return [
            column(target).alias("actual"),
            scores["prediction"].alias("predicted"),
            scores["confidence"].alias("confidence"),
            (F.col("product_id").isNotNull() & ~scores["unseen"]["product_id"]).alias(
                "known_product"
            ),
        ]

    scored = inference.score_table(df, bundle)
    return inference.per_target(
        scored, bundle, ["product_id"], build_outcome_columns
    ).filter("actual IS NOT NULL")


def run_evaluation(df: DataFrame, model_path: str, output_dir: str) -> DataFrame:
    """Compute summary metrics per target and write them to ``metrics.csv`` in target order."""
    bundle = inference.load_models(df.sparkSession, model_path)
    summary = materialise(metrics.summary(*_counts_and_classes(df, bundle), ["target"]))
    write_csv(summary.orderBy(_target_index(bundle)), f"{output_dir}/metrics.csv")
    return summary


def saved_retail_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write each saved model's accuracy, macro-averaged rates and F1 on all labelled transactions."""
    df = read_table(spark, data_dir, transactions.TABLE, spread=True)
    return run_evaluation(df, data_dir, unique_folder_path(spark, "retail-evaluation"))


def saved_retail_class_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest metrics per target and class to show differences that macro averages hide."""
    df = read_table(spark, data_dir, transactions.TABLE, spread=True)
    bundle = inference.load_models(spark, data_dir)
    rates = metrics.class_metrics(*_counts_and_classes(df, bundle), ["target"])
    return rates.select(
        "target", "label", "support", "hits", "sensitivity", "specificity"
    )


def retail_metrics_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per target and product to locate errors and assess performance on unseen products."""
    bundle = inference.load_models(spark, data_dir)
    group_cols = ["target", "product_id", "known_product"]
    df = read_table(spark, data_dir, transactions.TABLE, spread=True).filter(
        "product_id IS NOT NULL"
    )
    counts = materialise(
        predict_outcomes(df, bundle)
        .groupBy(*group_cols, "actual", "predicted")
        .agg(F.count("*").alias("n"), F.sum("confidence").alias("confidence"))
    )
    totals = counts.groupBy(*group_cols).agg(
        F.expr("sum(if(actual = predicted, n, 0)) AS hits"),
        F.expr("sum(confidence) / sum(n) AS mean_confidence"),
    )
    product_metrics = metrics.summary(counts, by=group_cols).join(totals, group_cols)
    return product_metrics.select(
        *group_cols, "n_rows", "hits", "accuracy", "f1_weighted", "mean_confidence"
    )


def _counts_and_classes(df: DataFrame, bundle: Bundle) -> tuple[DataFrame, Column]:
    """Return confusion counts by ``target`` and a column of class labels for each row's target."""
    counts = materialise(
        metrics.confusion_counts(predict_outcomes(df, bundle), by=["target"])
    )
    return counts, F.get(
        F.array(*[head.labels for head in inference.heads_of(bundle)]),
        _target_index(bundle),
    )


def _target_index(bundle: Bundle) -> Column:
    return index_of(
        F.col("target"), [head.target for head in inference.heads_of(bundle)]
    )
