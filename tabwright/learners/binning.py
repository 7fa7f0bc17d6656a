"""Discretise each feature into ordered bins, so that the initial split search has a fixed size.

Binning does not rule out any split: ``cuts`` refines every bin that could contain a better one.
"""

from functools import partial
from typing import NamedTuple

import numpy as np

from tabwright.learners.blocks import Blocks, merge_elementwise
from tabwright.runtime.arrays import splitmix64


class Bins(NamedTuple):
    """The concatenated bins of all features: each bin's minimum and maximum, and each feature's start offset."""

    low: np.ndarray
    high: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of_values(distinct_values: list[np.ndarray]) -> "Bins":
        """Create one bin per value from each feature's sorted distinct values."""
        values = np.concatenate(distinct_values)
        return Bins(values, values, np.cumsum([0, *map(len, distinct_values)]))

    @property
    def is_exact(self) -> bool:
        return self.low is self.high or bool((self.low == self.high).all())

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(np.diff(self.starts).max())

    def codes(self, columns: np.ndarray) -> np.ndarray:
        """Encode each value as its bin index within its feature, with one row per feature."""
        highs = np.split(self.high, self.starts[1:-1])
        return np.array(
            [
                np.searchsorted(high[:-1], values)
                for high, values in zip(highs, columns)
            ],
            self.code_type,
        )

    def values(self, codes: np.ndarray) -> np.ndarray:
        """Decode bin codes back to feature values. Only valid for exact bins."""
        return self.low.take(codes + self.starts[:-1, None])

    def last_below(self, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the code of the last bin on the left side of each split."""
        codes = np.zeros(feature.shape, self.code_type)
        for feature_id in np.unique(feature):
            high = self.high[self.starts[feature_id] : self.starts[feature_id + 1]]
            codes[feature == feature_id] = np.searchsorted(
                high[1:], threshold[feature == feature_id], "right"
            )
        return codes


def find_bins(blocks: Blocks, max_bins: int) -> Bins:
    """Compute at most ``max_bins`` bins per feature, independently of how the rows are partitioned.

    A feature with at most ``max_bins`` distinct values gets one bin per value. Otherwise, the bin edges are the
    values with the lowest hashes, a uniform sample that is consistent across blocks. A second pass then
    computes each bin's minimum and maximum.
    """
    if max_bins < 2:
        raise ValueError("A feature needs at least two bins.")
    sample = partial(_sample_values, count=max_bins + 1)
    samples = blocks.reduce(
        lambda block: [sample([values]) for values in block.columns],
        merge_elementwise(sample),
    )
    bins = Bins.of_values([values[:max_bins] for values in samples])
    if all(len(values) <= max_bins for values in samples):
        return bins

    def compute_bin_bounds(block) -> np.ndarray:
        bin_ids = (bins.codes(block.columns) + bins.starts[:-1, None]).ravel()
        bounds = np.full((2, len(bins.low)), -np.inf)
        np.maximum.at(bounds[0], bin_ids, -block.columns.ravel())
        np.maximum.at(bounds[1], bin_ids, block.columns.ravel())
        return bounds

    negated_low, high = blocks.reduce(compute_bin_bounds, np.maximum.reduce)
    return Bins(-negated_low, high, bins.starts)


def _sample_values(parts: list[np.ndarray], count: int) -> np.ndarray:
    # Adding 0.0 normalises -0.0 to 0.0, so that equal values have the same hash.
    values = np.unique(np.concatenate(parts)) + 0.0
    if len(values) <= count:
        return values
    return np.sort(
        values[np.argpartition(splitmix64(values.view(np.uint64)), count)[:count]]
    )
