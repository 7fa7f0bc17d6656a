"""Classification metrics for any number of models, runs or targets at once.

``confusion_counts`` scans the input once. All other metrics derive from those counts, which have
at most one row per label pair for each group in ``by``. Division by zero returns 0.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions import sql
from tabwright.functions.values import map_lookup
from tabwright.operators.profile import aggregate_rows
from tabwright.runtime import bounds

# A label domain: a list, or an array expression that may depend on the group.
Labels = Sequence | Column

OUTCOMES = ("tn", "fp", "fn", "tp")

_SUMMARY_ROW_NAMES = ("accuracy", "macro avg", "weighted avg")
_ACCURACY = sql.safe_divide("sum(hits)", "sum(support)")


def confusion_counts(
    df: DataFrame,
    actual: Column | str = "actual",
    predicted: Column | str = "predicted",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows per ``actual`` and ``predicted`` label pair as ``n``, ignoring rows missing either label."""
    pairs_df = df.select(*by, actual, predicted).toDF(*by, "actual", "predicted")
    return (
        pairs_df.dropna(subset=["actual", "predicted"])
        .groupBy(*pairs_df.columns)
        .agg(F.count("*").alias("n"))
    )


def label_domain(counts_df: DataFrame) -> list:
    """Return the sorted distinct actual and predicted labels across all groups."""
    labels_df = counts_df.select(F.explode(F.array("actual", "predicted"))).distinct()
    return sorted(
        label
        for (label,) in bounds.collect_bounded(labels_df, bounds.MAX_CLASSES, "labels")
    )


def confusion_matrix(
    counts_df: DataFrame, labels: Labels, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's confusion matrix in long format, filling unobserved label pairs with zero."""
    domain = _label_domain_column(counts_df, labels)
    zeros_df = (
        counts_df.select(*by)
        .distinct()
        .withColumn("actual", F.explode(domain))
        .withColumn("predicted", F.explode(domain))
        .withColumn("n", F.lit(0))
    )
    return (
        counts_df.unionByName(zeros_df)
        .groupBy(*by, "actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )


def wide_confusion_matrix(
    counts_df: DataFrame, labels: Sequence, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot the confusion matrix into ``real_<label>`` rows and ``pred_<label>`` columns."""
    pivot_cols = [
        F.expr(f"sum(if(predicted = {sql.literal(label)}, n, 0))").alias(
            f"pred_{label}"
        )
        for label in labels
    ]
    return (
        confusion_matrix(counts_df, labels, by)
        .groupBy(*by, "actual")
        .agg(
            F.concat(F.lit("real_"), F.col("actual").cast("string")).alias("entry"),
            *pivot_cols,
        )
        .orderBy(*by, "actual")
        .drop("actual")
    )


def class_metrics(
    counts_df: DataFrame, labels: Labels = (), by: Sequence[str] = ()
) -> DataFrame:
    """Compute one-vs-rest metrics for ``labels`` and any other class observed in the group.

    Returns ``support`` (actual count), ``claimed`` (predicted count), ``hits`` (true positives),
    ``precision``, ``sensitivity`` (recall, or per-class accuracy), ``specificity`` and ``f1``.
    """
    class_counts_df = counts_df.selectExpr(
        *by,
        "stack(2, actual, n, 0L, if(actual = predicted, n, 0L), predicted, 0L, n, 0L)"
        " AS (label, support, claimed, hits)",
    )
    if isinstance(labels, Column) or labels:
        domain_df = (
            counts_df.select(*by)
            .distinct()
            .withColumn("label", F.explode(_label_domain_column(counts_df, labels)))
        )
        class_counts_df = class_counts_df.union(
            domain_df.selectExpr("*", "0L", "0L", "0L")
        )
    return (
        class_counts_df.groupBy(*by, "label")
        .agg(
            *[
                F.expr(f"sum({name}) AS {name}")
                for name in ("support", "claimed", "hits")
            ]
        )
        .withColumn(
            "others", F.sum("support").over(Window.partitionBy(*by)) - F.col("support")
        )
        .selectExpr(
            "* EXCEPT (others)",
            f"{sql.safe_divide('hits', 'claimed')} AS precision",
            f"{sql.safe_divide('hits', 'support')} AS sensitivity",
            f"{sql.safe_divide('others - (claimed - hits)', 'others')} AS specificity",
            f"{sql.safe_divide('2 * hits', 'support + claimed')} AS f1",
        )
    )


def confusion_cells(
    counts_df: DataFrame, labels: Labels, by: Sequence[str] = ()
) -> DataFrame:
    """Join each ``confusion_matrix`` cell to its actual class's metrics and the group total, ``test_rows``."""
    metrics_df = class_metrics(counts_df, labels, by).select(
        *by,
        F.col("label").alias("actual"),
        F.sum("support").over(Window.partitionBy(*by)).alias("test_rows"),
        *("support", "hits", "sensitivity", "specificity", "precision", "f1"),
    )
    return confusion_matrix(counts_df, labels, by).join(metrics_df, [*by, "actual"])


def summary(
    counts_df: DataFrame, labels: Labels = (), by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with its row count, accuracy, macro rates, and macro and weighted F1.

    The macro rates average over the whole label domain, so unobserved classes affect them.
    Macro F1 averages only over the classes that occur as actual or predicted labels in the group.
    """
    aggregates = {
        "n_rows": "sum(support)",
        "accuracy": _ACCURACY,
        "sensitivity_macro": "avg(sensitivity)",
        "specificity_macro": "avg(specificity)",
        "f1_macro": "avg(f1) FILTER (WHERE support + claimed > 0)",
        "f1_weighted": _weighted_mean("f1"),
    }
    metrics_df = class_metrics(counts_df, labels, by)
    return metrics_df.groupBy(*by).agg(
        *[F.expr(f"{agg_sql} AS {name}") for name, agg_sql in aggregates.items()]
    )


def classification_report(
    counts_df: DataFrame,
    labels: Labels = (),
    by: Sequence[str] = (),
    captions: Mapping | None = None,
) -> DataFrame:
    """Return precision, recall, F1 and support per class, followed by three summary rows.

    ``captions`` optionally maps labels to display names.
    """
    metrics_df = class_metrics(counts_df, labels, by).withColumnRenamed(
        "sensitivity", "recall"
    )
    metric_names = ("precision", "recall", "f1")
    averages = [
        [sql.double(None), sql.double(None), _ACCURACY],
        [f"avg({name})" for name in metric_names],
        [_weighted_mean(name) for name in metric_names],
    ]
    summary_rows = [
        {
            "entry": sql.literal(entry),
            **dict(zip(metric_names, values)),
            "support": "sum(support)",
        }
        for entry, values in zip(_SUMMARY_ROW_NAMES, averages)
    ]
    per_class_df = metrics_df.select(
        *by,
        _display_label(F.col("label"), captions).alias("entry"),
        *metric_names,
        "support",
    )
    return per_class_df.unionByName(aggregate_rows(metrics_df, summary_rows, by))


def class_reports(
    counts_df: DataFrame,
    labels: Sequence,
    by: Sequence[str] = (),
    captions: Mapping | None = None,
    include_unobserved: bool = True,
) -> dict[str, DataFrame]:
    """Return the confusion matrix, per-class rates and classification report, each sorted for display.

    If ``include_unobserved`` is false, the classification report omits labels absent from the counts.
    """
    entries = F.transform(
        _label_domain_column(counts_df, labels),
        lambda label: _display_label(label, captions),
    )
    sort_key = F.array_position(
        F.concat(entries, F.expr(sql.array(_SUMMARY_ROW_NAMES))), F.col("entry")
    )
    report_df = classification_report(
        counts_df, labels if include_unobserved else (), by, captions
    )
    rates_df = class_metrics(counts_df, labels, by).selectExpr(
        *by,
        "label",
        "support",
        "hits",
        "sensitivity AS class_accuracy",
        "sensitivity",
        "specificity",
    )
    return {
        "confusion_matrix": wide_confusion_matrix(counts_df, labels, by),
        "class_rates": rates_df.orderBy(*by, "label"),
        "classification_report": report_df.orderBy(*by, sort_key),
    }


def binary_metrics(
    counts_df: DataFrame, by: Sequence[str] = (), pos_label: object = 1
) -> DataFrame:
    """Compute TN, FP, FN and TP counts and the derived rates for ``pos_label`` versus the rest."""
    outcome_sql = f"2 * int(actual = {sql.literal(pos_label)}) + int(predicted = {sql.literal(pos_label)})"
    totals = [
        F.expr(f"sum(if({outcome_sql} = {index}, n, 0)) AS {name}")
        for index, name in enumerate(OUTCOMES)
    ]
    return with_binary_rates(counts_df.groupBy(*by).agg(*totals))


def with_binary_rates(outcomes_df: DataFrame) -> DataFrame:
    """Add accuracy, sensitivity, specificity and F1, computed from ``tn``, ``fp``, ``fn`` and ``tp``."""
    return outcomes_df.selectExpr(
        "*",
        f"{sql.safe_divide('tp + tn', 'tn + fp + fn + tp')} AS accuracy",
        f"{sql.safe_divide('tp', 'tp + fn')} AS sensitivity",
        f"{sql.safe_divide('tn', 'tn + fp')} AS specificity",
        f"{sql.safe_divide('2 * tp', '2 * tp + fp + fn')} AS f1",
    )


def _display_label(label: Column, captions: Mapping | None) -> Column:
    return (
        F.coalesce(map_lookup(label, captions, "string"), label.cast("string"))
        if captions
        else label.cast("string")
    )


def _weighted_mean(metric: str) -> str:
    return sql.safe_divide(f"sum({metric} * support)", "sum(support)")


def _label_domain_column(counts_df: DataFrame, labels: Labels) -> Column:
    domain = labels if isinstance(labels, Column) else F.expr(sql.array(labels))
    return domain.cast(f"array<{counts_df.schema['actual'].dataType.simpleString()}>")
