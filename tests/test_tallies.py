import numpy as np
import pytest

from tabwright.learners.splits import NodeEntries, FeatureRanges, PackedTally
from tabwright.runtime.arrays import KeyedSums


@pytest.mark.parametrize("spacing", [1, 200], ids=["dense", "sparse"])
def test_packed_histograms_use_three_bytes_per_bin_and_merge_without_overflow(spacing):
    histogram = KeyedSums(
        np.arange(500) * spacing, np.stack([np.full(500, 250), np.full(500, 200)])
    )
    packed = PackedTally.of(histogram)
    empty = PackedTally.of(KeyedSums(histogram.keys[:0], histogram.sums[:, :0]))
    assert sum(values.nbytes for values in packed) == 3 * 500
    keys, sums = PackedTally.merged([packed, empty, packed]).unpacked()
    np.testing.assert_array_equal(keys, histogram.keys)
    np.testing.assert_array_equal(sums, 2 * histogram.sums)
    assert not len(PackedTally.merged([empty, empty]).unpacked().keys)


@pytest.mark.parametrize("flags, entries", [(0, 200), (19, 200), (19, 0)])
def test_feature_ranges_bit_pack_binary_features(flags, entries):
    rng = np.random.default_rng(0)
    columns = np.vstack(
        [rng.normal(size=(2, 200)), np.where(rng.random((flags, 200)) < 0.2, 2.5, -1)]
    )
    row_indices = np.arange(entries)
    node_indices = rng.integers(1, 90, entries)
    feature_ranges = FeatureRanges(columns)
    expected = np.full((2, 90, len(columns)), -np.inf)
    for bound, sign in zip(expected, (-1, 1)):
        np.maximum.at(bound, node_indices, sign * columns.T[row_indices])
    np.testing.assert_array_equal(
        feature_ranges.of(NodeEntries(row_indices, node_indices, np.ones(entries)), 90),
        expected,
    )
    assert len(feature_ranges.bits) == -(-flags // 8)
