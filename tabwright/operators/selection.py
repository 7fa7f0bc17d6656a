"""Rank models, tuning candidates and features, and select an exemplar prediction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions import sql
from tabwright.runtime import bounds

# Test metrics used to rank models, in priority order.
RANKING_METRICS = ("f1_weighted", "accuracy", "f1_macro")

# Round scores to this precision so that floating-point summation order cannot break a tie.
TIE_DECIMAL_PLACES = 9


def rank_models(
    scores: DataFrame,
    metrics: Sequence[str],
    tie_break_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``rank``, best first, to a DataFrame with one row per model or candidate."""
    sort_cols = [F.round(name, TIE_DECIMAL_PLACES).desc() for name in metrics]
    return scores.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*by).orderBy(*sort_cols, tie_break_col)),
    )


def feature_importances(gains: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by normalised gain per tree, averaged over trees with positive total gain.

    ``gains`` has a ``tree_no``, a ``feature`` name and a ``gain`` for every split in a forest.
    Ties are broken by the order of ``features``.
    """
    per_tree_shares = (
        gains.groupBy("tree_no", "feature")
        .agg(F.sum("gain").alias("gain"))
        .withColumn("tree_gain", F.sum("gain").over(Window.partitionBy("tree_no")))
        .filter("tree_gain > 0")
        .selectExpr("feature", "int(NULL) AS feature_no", "gain / tree_gain AS share")
    )
    zero_shares = bounds.local_table(
        gains.sparkSession,
        [(name, index, 0.0) for index, name in enumerate(features)],
        "feature string, feature_no int, share double",
    )
    shares = (
        per_tree_shares.union(zero_shares)
        .groupBy("feature")
        .agg(F.max("feature_no").alias("feature_no"), F.sum("share").alias("share"))
    )
    # Shares sum to 1 per tree, so their total equals the number of trees with positive gain.
    scores = shares.withColumn(
        "importance", F.expr(sql.safe_divide("share", "sum(share) OVER ()"))
    )
    return rank_models(scores, ["importance"], "feature_no").select(
        "feature", "importance", "rank"
    )


def select_exemplar(
    df: DataFrame, order_col: str, correct: Column, confidence: Column, eligible: Column
) -> DataFrame:
    """Return the first ``eligible`` row, falling back to the highest ``correct``, then ``confidence``.

    Each task keeps only its top row, which avoids shuffling the full dataset.
    """
    return (
        df.withColumns(
            {
                "_first": F.when(eligible, F.col(order_col)),
                "_right": correct,
                "_certainty": confidence,
            }
        )
        .orderBy(
            F.asc_nulls_last("_first"),
            F.desc("_right"),
            F.desc("_certainty"),
            order_col,
        )
        .limit(1)
        .drop("_first", "_right", "_certainty")
    )
