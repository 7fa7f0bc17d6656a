import pickle

import numpy as np
from tabwright.learners.binning import Bins

COLUMNS = np.random.default_rng(0).normal(size=(20, 1_000)).round(1)
BINS = Bins.of_values(list(map(np.unique, COLUMNS)))


def test_splitting_on_bin_codes_matches_splitting_on_raw_values():
    feature = np.array([0, 3, 3, 19])
    threshold = np.array([0.05, 0.5, COLUMNS[3].min(), np.finfo(float).max])
    right_mask = (
        BINS.codes(COLUMNS)[feature] > BINS.last_below(feature, threshold)[:, None]
    )
    np.testing.assert_array_equal(right_mask, COLUMNS[feature] > threshold[:, None])
