import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.learners import blocks, growth, voting
from tabwright.learners.forest import ExtraTrees, ForestModel, RandomForest
from tabwright.learners.nodes import read_tree_chunks
from tabwright.learners.voting import WholeForest
from tabwright.operators import joins
from tabwright.operators.routing import LEAF
from tabwright.runtime import bounds
from tests.helpers import (
    create_labelled_df,
    collect_as_pandas,
    probabilities,
    rows,
    make_three_class_data,
)

MATRIX, LABELS = make_three_class_data(240)
BALANCED_WEIGHTS = (len(LABELS) / 3 / np.bincount(LABELS))[LABELS]


@pytest.fixture(scope="module")
def table(spark):
    return create_labelled_df(spark, MATRIX, LABELS)


def impurity(indices, criterion):
    weights = np.bincount(LABELS[indices], BALANCED_WEIGHTS[indices])
    class_probs = weights[weights > 0] / weights.sum()
    return weights.sum() * (
        1 - class_probs @ class_probs
        if criterion == "gini"
        else -class_probs @ np.log(class_probs)
    )


def traverse_nodes(model):
    """Yield (tree, depth, feature, threshold, class probabilities, training row indices) for each node."""
    chunks = list(read_tree_chunks(model.pieces.toArrow()))
    router, roots, class_probs, *_ = WholeForest.of(
        chunks, np.array(model.settings.classWeights)
    )
    queue = [(tree, root, 0, np.arange(len(LABELS))) for tree, root in enumerate(roots)]
    for tree, node, depth, indices in queue:
        feature = router.feature[node]
        threshold = router.threshold[node]
        yield tree, depth, feature, threshold, class_probs[node], indices
        if feature != LEAF:
            right_mask = MATRIX[indices, feature] > threshold
            queue += [
                (tree, router.left[node] + side, depth + 1, indices[right_mask == side])
                for side in (0, 1)
            ]


@pytest.mark.parametrize(
    "criterion, bins", [("gini", 4_096), ("entropy", 4_096), ("gini", 3)]
)
def test_every_split_matches_brute_force_optimum(table, criterion, bins):
    params = {
        "maxDepth": 5,
        "minSplit": 9,
        "minLeaf": 3,
        "criterion": criterion,
        "balanced": True,
    }
    model = RandomForest(
        numTrees=1, bootstrap=False, featuresPerSplit=5, maxBins=bins, **params
    ).fit(table)
    gains = np.zeros(5)
    for _, depth, feature, threshold, class_probs, indices in traverse_nodes(model):
        split_masks = [
            values <= split_value
            for values in MATRIX[indices].T
            for split_value in np.unique(values)
        ]
        valid_masks = [
            left for left in split_masks if 3 <= left.sum() <= len(indices) - 3
        ]
        weights = np.bincount(LABELS[indices], BALANCED_WEIGHTS[indices], 3)
        np.testing.assert_allclose(class_probs, weights / weights.sum())
        assert (feature == LEAF) == (
            depth == 5 or len(indices) < 9 or not valid_masks or class_probs.max() == 1
        )
        if feature != LEAF:
            split_impurity, *candidate_impurities = (
                impurity(indices[left], criterion) + impurity(indices[~left], criterion)
                for left in [MATRIX[indices, feature] <= threshold, *valid_masks]
            )
            assert split_impurity == pytest.approx(min(candidate_impurities), abs=1e-4)
            gains[feature] += impurity(indices, criterion) - split_impurity
    np.testing.assert_allclose(
        collect_as_pandas(model.importances(list("abcde")), "feature").importance,
        gains / gains.sum(),
    )


def test_extra_trees_thresholds_are_uniform_over_non_constant_feature_range(table):
    scaled_thresholds = []
    for _, _, feature, threshold, class_probs, indices in traverse_nodes(
        ExtraTrees(numTrees=8, featuresPerSplit=1).fit(table)
    ):
        values = MATRIX[indices]
        if feature == LEAF:
            assert class_probs.max() == 1 or not np.ptp(values, axis=0).any()
        else:
            scaled_thresholds.append(
                (threshold - values[:, feature].min()) / np.ptp(values[:, feature])
            )
    assert 0 <= min(scaled_thresholds) and max(scaled_thresholds) < 1
    np.testing.assert_allclose(
        np.quantile(scaled_thresholds, [0.25, 0.5, 0.75]), [0.25, 0.5, 0.75], atol=0.06
    )


def test_bootstrap_sample_covers_about_two_thirds_of_rows(table):
    (root_chunk,) = read_tree_chunks(
        RandomForest(numTrees=60, maxDepth=0).fit(table).pieces.toArrow()
    )
    assert root_chunk.nodes.rows.mean() == pytest.approx(240 * (1 - 1 / np.e), rel=0.03)
    assert root_chunk.nodes.counts.sum(axis=1).mean() == pytest.approx(240, rel=0.03)
    assert len(set(root_chunk.nodes.rows)) > 10


@pytest.mark.parametrize("learner", [RandomForest, ExtraTrees])
def test_forest_is_independent_of_partitioning_and_batching(
    table, learner, monkeypatch, tmp_path
):
    estimator = learner(keyCol="key", numTrees=2, maxDepth=4, balanced=True)
    expected = probabilities(estimator.fit(table), table)
    np.testing.assert_allclose(expected.sum(axis=1), 1)

    for module, limits in {
        blocks: {"BLOCK_ROWS": 9, "FAN_IN": 2, "MOST_ROWS_PER_TASK": 80},
        growth: {
            "TALLIED_DEPTH": 1,
            "BATCH_ROWS": 200,
            "WAVE_BYTES": 500,
            "PASS_CELLS": 100,
            "SHARD_CELLS": 30,
        },
        joins: {"GROUP_ROWS": 30},
        bounds: {"BROADCAST_BYTES": 0},
    }.items():
        for name, value in limits.items():
            monkeypatch.setattr(module, name, value)
    estimator.fit(table.repartition(5)).save(str(tmp_path / "forest"))
    reloaded = ForestModel.load(str(tmp_path / "forest"))
    assert reloaded.settings.numGroves == 2
    np.testing.assert_allclose(probabilities(reloaded, table), expected, atol=1e-11)


def test_limited_depth_shuffles_less_than_input_size_and_no_task_receives_all_rows(
    table, monkeypatch
):
    shuffled_batches = []
    original_flat_map = blocks.Blocks.flat_map

    def flat_map_spy(self, function, schema):
        shuffled_df = original_flat_map(self, function, schema)
        shuffled_batches.extend(
            shuffled_df.groupBy("batch")
            .agg(F.sum(F.length("records")).alias("size"))
            .collect()
        )
        return shuffled_df

    monkeypatch.setattr(blocks.Blocks, "flat_map", flat_map_spy)
    row_bytes = 8 * MATRIX.shape[1] + 10
    RandomForest(numTrees=20, maxDepth=6).fit(table)
    assert sum(batch.size for batch in shuffled_batches) < row_bytes * len(LABELS)
    full_depth_model = RandomForest(numTrees=5, bootstrap=False, maxBins=16).fit(table)
    assert (
        0 < max(batch.size for batch in shuffled_batches) <= row_bytes * len(LABELS) / 2
    )
    assert (probabilities(full_depth_model, table).argmax(axis=1) == LABELS).all()


@pytest.mark.parametrize("broadcast", [True, False])
def test_candidates_with_shared_trees_match_separately_fitted_forests(
    spark, table, monkeypatch, broadcast
):
    monkeypatch.setattr(
        ForestModel,
        "_fits_broadcast",
        lambda model: broadcast or model.settings.numTrees < 8,
    )
    test_df = create_labelled_df(spark, *make_three_class_data(300, seed=1))
    forest = RandomForest(keyCol="key")
    candidates = [
        {forest.numTrees: 7, forest.maxDepth: 1},
        {forest.numTrees: 3, forest.minSplit: 30},
        {forest.numTrees: 2},
        {forest.numTrees: 4, forest.minLeaf: 6},
    ]
    predictions_df = forest.predict_candidates(table, test_df, candidates)
    expected = [
        (index, *cell)
        for index, model in enumerate(forest.fit(table, candidates))
        for cell in rows(
            model.transform(test_df).groupBy("label", "prediction").count()
        )
    ]
    assert (
        rows(predictions_df.groupBy("candidate", "actual", "predicted").count())
        == expected
    )


def test_identical_rows_with_different_labels_share_one_leaf(spark):
    constant_df = create_labelled_df(spark, np.ones((30, 3)), np.arange(30) % 3 // 2)
    for learner in (RandomForest, ExtraTrees):
        model = learner(numTrees=2, bootstrap=False).fit(constant_df)
        np.testing.assert_allclose(probabilities(model, constant_df)[0], [2 / 3, 1 / 3])


def test_invalid_criterion_or_empty_input_raises(table):
    with pytest.raises(ValueError, match="criterion"):
        RandomForest(criterion="variance").fit(table)
    with pytest.raises(ValueError, match="no labelled rows"):
        RandomForest().fit(table.where("label > 9"))


def test_subtree_rows_are_shuffled_as_bin_codes_when_bins_are_exact(table, monkeypatch):
    shuffled_dfs = []
    original_flat_map = blocks.Blocks.flat_map
    monkeypatch.setattr(
        blocks.Blocks,
        "flat_map",
        lambda *args: shuffled_dfs.append(original_flat_map(*args)) or shuffled_dfs[-1],
    )
    model = RandomForest(numTrees=1, bootstrap=False).fit(table)
    subtrees = [
        chunk for chunk in read_tree_chunks(model.pieces.toArrow()) if chunk.batch >= 0
    ]
    num_shuffled_rows = sum(
        chunk.nodes.rows[: len(chunk.roots)].sum() for chunk in subtrees
    )
    assert shuffled_dfs[0].agg(F.sum(F.length("records"))).first()[
        0
    ] == num_shuffled_rows * (MATRIX.shape[1] + 10)


def test_blocks_store_only_bin_codes_when_bins_are_exact(table, monkeypatch):
    captured_blocks = []
    original_stream = blocks.Blocks.stream

    def stream_spy(self, *args):
        captured_blocks.extend(blocks.unpacked([self.frame.toArrow()]))
        return original_stream(self, *args)

    monkeypatch.setattr(blocks.Blocks, "stream", stream_spy)
    RandomForest(numTrees=1, maxDepth=1).fit(table)
    assert all(block.columns is block.codes for block in captured_blocks)
    assert sum(block.columns.nbytes for block in captured_blocks) == MATRIX.size


def test_join_based_scoring_does_not_replicate_rows_per_tree(spark, table, monkeypatch):
    model = RandomForest(keyCol="key", numTrees=12).fit(table)
    row_counts = []
    original_cogroup = voting.cogroup_in_pieces
    expected = probabilities(model, table)

    def cogroup_spy(source_df, num_source_rows, route_rows, *args):
        row_counts.append(route_rows(source_df).count())
        return original_cogroup(source_df, num_source_rows, route_rows, *args)

    monkeypatch.setattr(voting, "cogroup_in_pieces", cogroup_spy)
    monkeypatch.setattr(ForestModel, "_fits_broadcast", lambda model: False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    np.testing.assert_allclose(probabilities(model, table), expected, atol=1e-11)
    assert 0 < sum(row_counts) <= 2 * len(LABELS)


def test_candidates_differing_only_in_min_leaf_share_shuffled_rows(table, monkeypatch):
    shuffled_dfs = []
    original_flat_map = blocks.Blocks.flat_map
    monkeypatch.setattr(
        blocks.Blocks,
        "flat_map",
        lambda *args: shuffled_dfs.append(original_flat_map(*args)) or shuffled_dfs[-1],
    )
    forest = RandomForest(keyCol="key", numTrees=4, featuresPerSplit=5)
    for min_leaf_sizes in ([1], [1, 2]):
        forest.predict_candidates(
            table, table, [{forest.minLeaf: min_leaf} for min_leaf in min_leaf_sizes]
        )
    single_bytes, combined_bytes = (
        df.agg(F.sum(F.length("records"))).first()[0] for df in shuffled_dfs
    )
    assert combined_bytes < 1.4 * single_bytes


@pytest.mark.parametrize(
    "learner, row_bytes",
    [
        (ExtraTrees(), 5 + 10),
        (RandomForest(bootstrap=False, maxBins=16), 3 * 8 + 2 + 10),
    ],
)
def test_low_cardinality_features_are_shuffled_as_bin_codes(
    table, monkeypatch, learner, row_bytes
):
    shuffled_dfs = []
    original_flat_map = blocks.Blocks.flat_map
    monkeypatch.setattr(
        blocks.Blocks,
        "flat_map",
        lambda *args: shuffled_dfs.append(original_flat_map(*args)) or shuffled_dfs[-1],
    )
    chunks = read_tree_chunks(
        learner.fit(
            table, {learner.numTrees: 1, learner.featuresPerSplit: 5}
        ).pieces.toArrow()
    )
    num_shuffled_rows = sum(
        chunk.nodes.rows[: len(chunk.roots)].sum()
        for chunk in chunks
        if chunk.batch >= 0
    )
    assert (
        shuffled_dfs[0].agg(F.sum(F.length("records"))).first()[0]
        == num_shuffled_rows * row_bytes
    )
