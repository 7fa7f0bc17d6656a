import json
import uuid

import numpy as np
import pandas as pd
import pytest
from tabwright.plans.wine import models
from tests.helpers import assert_stratified, collect_as_pandas, rows, weighted_f1

CLASHING_NAMES = [
    "prediction",
    "predicted",
    "probability",
    "confidence",
    "features",
    "Side",
]


@pytest.mark.parametrize(
    "query, least_f1",
    [
        (models.wine_random_forest, 0.5),
        (models.wine_extra_trees, 0.5),
        (models.wine_gradient_boosting, 0.5),
        (models.wine_adaboost, 0.4),
    ],
)
def test_each_ensemble_meets_f1_threshold_on_test_set(
    spark, learnable_dir, query, least_f1
):
    scored_pdf = collect_as_pandas(query(spark, learnable_dir))
    probabilities = np.stack(scored_pdf.iloc[:, -1])
    test_pdf = scored_pdf[scored_pdf.side == "test"]
    assert_stratified(scored_pdf.quality, scored_pdf.side == "test", 4)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert (
        probabilities.min() >= 0
        and (
            np.unique(scored_pdf.quality)[probabilities.argmax(axis=1)]
            == scored_pdf.predicted
        ).all()
    )
    assert weighted_f1(test_pdf.quality, test_pdf.predicted) > least_f1
