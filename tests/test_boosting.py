import numpy as np
import pytest

from tabwright.learners import blocks
from tabwright.plans.wine import models
from tests.helpers import (
    create_labelled_df,
    probabilities,
    read_pandas_table,
    make_three_class_data,
)

MATRIX, LABELS = make_three_class_data(200)


@pytest.fixture(scope="module")
def table(spark):
    return create_labelled_df(spark, MATRIX, LABELS)


def fit_reference_tree_leaves(indices, residual, depth):
    """Fit a least-squares tree by exhaustive split search and return the row indices in each leaf."""
    split_masks = [
        values <= threshold
        for values in MATRIX[indices].T
        for threshold in np.unique(values)[:-1]
    ]
    if not depth or not split_masks:
        return [indices]
    left = min(
        split_masks,
        key=lambda mask: round(
            sum(residual[indices[s]].var() * s.sum() for s in (mask, ~mask)), 9
        ),
    )
    return [
        leaf
        for mask in (left, ~left)
        for leaf in fit_reference_tree_leaves(indices[mask], residual, depth - 1)
    ]


def compute_reference_probabilities(num_rounds, learning_rate, depth):
    scores = np.tile(np.log(np.bincount(LABELS) / len(LABELS)), (len(LABELS), 1))
    for _ in range(num_rounds):
        class_probs = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
        for label, prob in enumerate(class_probs.T):
            residual = (LABELS == label) - prob
            for leaf in fit_reference_tree_leaves(
                np.arange(len(LABELS)), residual, depth
            ):
                scores[leaf, label] += (
                    learning_rate
                    * 2
                    / 3
                    * residual[leaf].sum()
                    / (prob * (1 - prob))[leaf].sum()
                )
    return np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)


def test_wine_adaboost_stumps_match_reference_and_minimise_gini(spark, small_dir):
    wine = read_pandas_table(small_dir, "wine_samples").dropna(subset="quality")
    wine = wine[np.isfinite(wine.loc[:, "fixed_acidity":"alcohol"]).all(axis=1)]
    wine = wine[wine.groupby("quality").quality.transform("size") > 1]
    classes = np.unique(wine.quality)
    weights = (wine.quality.to_numpy()[:, None] == classes) / len(wine)

    def compute_gini(*children):
        return sum(
            child.sum(axis=-1) - np.square(child).sum(axis=-1) / child.sum(axis=-1)
            for child in children
        )

    def find_min_gini(values):
        order = np.argsort(values)
        left = weights[order].cumsum(axis=0)
        right = weights[order[::-1]].cumsum(axis=0)[::-1]
        split_indices = np.flatnonzero(np.diff(values[order]))
        return compute_gini(left[split_indices], right[split_indices + 1]).min()

    stumps = models.adaboost_rounds(spark, small_dir).collect()
    assert [stump.round_no for stump in stumps] == list(range(1, 101))
    for stump in stumps:
        left_mask = wine[stump.feature].to_numpy() <= stump.threshold
        left, right = weights[left_mask].sum(axis=0), weights[~left_mask].sum(axis=0)
        assert compute_gini(left, right) == pytest.approx(
            min(map(find_min_gini, wine.loc[:, "fixed_acidity":"alcohol"].T.values))
        )
        assert (stump.left_label, stump.right_label) == (
            classes[left.argmax()],
            classes[right.argmax()],
        )
        misclassified = (
            np.where(left_mask, stump.left_label, stump.right_label)
            != wine.quality.to_numpy()
        )
        assert stump.error == pytest.approx(weights[misclassified].sum())
        assert stump.alpha == pytest.approx(
            0.5 * np.log((1 - stump.error) / stump.error * (len(classes) - 1))
        )
        weights[misclassified] *= np.exp(stump.alpha)
        weights /= weights.sum()
