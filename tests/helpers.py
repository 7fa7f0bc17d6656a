"""Test helpers and single-node reference implementations for validating distributed results."""

import math

import numpy as np
import pandas as pd

from tabwright.runtime.bounds import local_table


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def collect_as_pandas(df, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def create_labelled_df(spark, features: np.ndarray, labels: np.ndarray):
    """Create a DataFrame with ``key``, ``features`` and ``label`` columns."""
    records = zip(range(len(labels)), features.tolist(), labels.tolist())
    return local_table(
        spark, records, "key bigint, features array<double>, label int"
    ).coalesce(2)


def probabilities(model, df) -> np.ndarray:
    return np.array(
        [
            row.probability
            for row in sorted(
                model.transform(df).select("key", "probability").collect()
            )
        ]
    )


def make_three_class_data(
    num_rows: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate noisy, imbalanced classes with two informative features, a noise feature, a rare flag and a constant."""
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [
            rng.normal(size=(num_rows, 3)).round(1),
            rng.random(num_rows) < 0.1,
            np.ones(num_rows),
        ]
    )
    return features, np.digitize(
        features[:, 0] + features[:, 1] / 2 + rng.normal(0, 0.4, num_rows), [-0.2, 1.2]
    )


def compute_distances(points: np.ndarray, query_indices: np.ndarray) -> np.ndarray:
    """Return Euclidean distances from the points at ``query_indices`` to all points. Self-distances are set to infinity."""
    distances = np.sqrt(
        sum(np.square(values[query_indices, None] - values) for values in points.T)
    )
    distances[np.arange(len(query_indices)), query_indices] = np.inf
    return distances


def weighted_f1(actual: pd.Series, predicted: pd.Series) -> float:
    def f1(label) -> float:
        is_actual = actual == label
        is_predicted = predicted == label
        return (
            2
            * (is_actual & is_predicted).sum()
            / (is_actual.sum() + is_predicted.sum())
        )

    return sum(
        f1(label) * weight
        for label, weight in actual.value_counts(normalize=True).items()
    )


def roc_auc(actual: pd.Series, score: pd.Series) -> float:
    positives = (actual == 1).sum()
    negatives = (actual == 0).sum()
    return (score.rank()[actual == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_near_quantile(estimate: float, values: pd.Series, p: float) -> None:
    """Assert that ``estimate`` is the ``p`` quantile of the finite values, within a relative rank error of 0.001."""
    sorted_values = np.sort(values[np.isfinite(values)])
    min_rank = math.floor((p - 0.001) * len(sorted_values))
    max_rank = math.ceil((p + 0.001) * len(sorted_values)) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, len(sorted_values)) - 1]
    )


def assert_stratified(
    labels: pd.Series, is_holdout: pd.Series, holdout_divisor: int
) -> None:
    """Assert that ``1 / holdout_divisor`` of the rows (rounded up) are held out, each class within one row of its proportional share."""
    assert is_holdout.sum() == math.ceil(len(labels) / holdout_divisor)
    by_class = is_holdout.groupby(labels)
    assert ((by_class.sum() - by_class.size() * is_holdout.mean()).abs() < 1).all()


def assert_interpolated(
    synthetic_pdf: pd.DataFrame,
    original_pdf: pd.DataFrame,
    label_col: str,
    scales: pd.Series,
    binary_cols=(),
) -> None:
    """Assert that each synthetic row interpolates between its base row and one of that row's five nearest neighbours.

    Neighbours are rows of the same class in ``original_pdf``, which must be indexed by ID.
    """
    for label, synthetic_rows in synthetic_pdf.groupby(label_col):
        original_rows = original_pdf.loc[
            original_pdf[label_col] == label, scales.index
        ].astype(float)
        base, neighbour = (
            original_rows.loc[synthetic_rows[id_col]].reset_index(drop=True)
            for id_col in ("base_id", "neighbour_id")
        )
        expected = base + (neighbour - base).mul(synthetic_rows.gap.to_numpy(), axis=0)
        expected[list(binary_cols)] = expected[list(binary_cols)].round()
        np.testing.assert_allclose(synthetic_rows[scales.index], expected, atol=1e-9)
        assert (
            synthetic_rows.base_id != synthetic_rows.neighbour_id
        ).all() and synthetic_rows.gap.between(0, 1).all()
        sample = synthetic_rows.head(1_000)
        distances = compute_distances(
            (original_rows / scales).to_numpy(),
            original_rows.index.get_indexer(sample.base_id),
        )
        neighbour_distances = distances[
            np.arange(len(sample)), original_rows.index.get_indexer(sample.neighbour_id)
        ]
        assert ((distances < neighbour_distances[:, None] - 1e-9).sum(axis=1) < 5).all()
