"""Convert model scores to predicted classes, risk bands and display values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.values import value_at

# Risk bands in ascending order, and the lower bounds of the second and third bands.
RISK_BANDS = ("low", "medium", "high")
RISK_BAND_THRESHOLDS = (0.35, 0.65)

DECISION_THRESHOLD = 0.5
DISPLAY_DECIMALS = 4


def risk_band(
    score: Column,
    labels: Sequence[str] = RISK_BANDS,
    thresholds: Sequence[float] = RISK_BAND_THRESHOLDS,
) -> Column:
    """Return the risk band for an unrounded score. A score equal to a threshold falls in the higher band."""
    cases = [
        F.when(score < threshold, label)
        for label, threshold in zip(labels[:-1], thresholds, strict=True)
    ]
    return F.coalesce(*cases, F.when(score.isNotNull(), labels[-1]))


def predicted_class(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the score is above the threshold, otherwise 0."""
    return (score > threshold).cast("int")


def risk_group(
    score: Column, labels: Sequence[str] = ("low risk", "high risk")
) -> Column:
    """Return the display label for the predicted class."""
    return value_at(labels, predicted_class(score))


def round_for_display(score: Column) -> Column:
    """Round a score for display. Thresholds are always applied before rounding."""
    return F.bround(score, DISPLAY_DECIMALS)
