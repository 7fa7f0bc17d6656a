"""Tests that binning loses no candidate splits, regardless of feature cardinality."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabwright.learners import blocks, cuts, growth
from tabwright.learners.forest import RandomForest
from tabwright.runtime.arrays import to_lists
from tabwright.runtime.storage import materialise
from tests.helpers import collect_as_pandas


def create_training_df(spark, matrix, labels):
    columns = {
        "key": np.arange(len(labels)),
        "features": to_lists(matrix),
        "label": labels.astype(int),
    }
    return materialise(spark.createDataFrame(pa.table(columns)))


def continuous(num_rows):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(num_rows, 3))
    return matrix, np.digitize(
        matrix[:, 0] + matrix[:, 1] ** 2 + rng.normal(0, 0.3, num_rows), [0.3, 2]
    )


@pytest.mark.parametrize("learner", [RandomForest(numTrees=5, bootstrap=False)])
def test_learns_rare_class_narrower_than_one_bin(spark, learner):
    values = np.arange(20_000.0)
    train_df = create_training_df(spark, values[:, None], values >= 19_970)
    assert (
        learner.fit(train_df, {learner.maxBins: 64})
        .transform(train_df)
        .where("prediction != label")
        .count()
        == 0
    )


@pytest.mark.parametrize("learner", [RandomForest(numTrees=2, maxDepth=3)])
def test_model_is_independent_of_task_count(spark, learner, monkeypatch):
    train_df = create_training_df(spark, *continuous(200_000))
    scores = []
    original_packed = blocks.Blocks.packed
    monkeypatch.setattr(
        blocks.Blocks,
        "packed",
        lambda df, count, pack, *_: original_packed(df, count, pack, count),
    )
    for num_tasks in (2, 4):
        monkeypatch.setattr(blocks, "MOST_ROWS_PER_TASK", 200_000 // num_tasks)
        scored_df = learner.fit(train_df, {learner.keyCol: "key"}).transform(train_df)
        scores.append(
            collect_as_pandas(
                scored_df.select(
                    "key", vector_to_array(F.col("probability"))[0].alias("p")
                ),
                "key",
            ).p
        )
    np.testing.assert_allclose(*scores, rtol=0, atol=1e-12)


def test_forest_collects_splits_but_not_bin_slices_to_driver(spark, collected_bytes):
    model = RandomForest(keyCol="key", numTrees=4, maxDepth=2, maxBins=64).fit(
        create_training_df(spark, *continuous(2_000))
    )
    assert model.settings.numNodes > 20 and sum(collected_bytes) < 30_000


def test_features_with_exact_bins_add_no_split_refinement_passes(spark, monkeypatch):
    calls, original_find_cuts = [], growth._find_cuts
    monkeypatch.setattr(
        growth,
        "_find_cuts",
        lambda *args: calls.append(args) or original_find_cuts(*args),
    )
    monkeypatch.setattr(growth, "PASS_CELLS", 1_200)
    matrix, labels = continuous(2_000)
    matrix[:, 1:] = matrix[:, 1:].round()
    RandomForest(
        keyCol="key", numTrees=4, maxDepth=1, maxBins=64, featuresPerSplit=3
    ).fit(create_training_df(spark, matrix, labels))
    assert len(calls) == 1


def test_binary_search_is_limited_to_rows_near_candidate_intervals(monkeypatch):
    search_sizes = []
    original_search = np.searchsorted
    indices = np.arange(10_000)
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda *args: search_sizes.append(len(args[1])) or original_search(*args),
    )
    intervals = map(np.array, ([1, 1], [0, 0], [100.0, 160.0], [140.0, 200.0]))
    slices = cuts._aggregate_slices(
        *intervals,
        indices[None] * 1.0,
        indices,
        indices % 4 - 1,
        lambda selected: np.ones((1, len(selected))),
    )
    assert (
        list(slices.low) == [*range(102, 140, 4), *range(162, 200, 4)]
        and slices.sums.sum() == 20
    )
    assert max(search_sizes) == 25
