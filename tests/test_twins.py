"""Trees that differ only in minimum leaf size share computation and still match independently fitted trees."""

from dataclasses import replace

import numpy as np
import pytest

from tabwright.learners import growth, splits, voting
from tabwright.learners.forest import ForestModel, RandomForest
from tabwright.operators.routing import LEAF, Router
from tabwright.runtime.arrays import concat, take
from tests.helpers import create_labelled_df, probabilities, rows, make_three_class_data


@pytest.fixture(scope="module")
def table(spark):
    return create_labelled_df(spark, *make_three_class_data(240))


def sort_nodes_by_level(nodes, num_trees):
    """Return the nodes in breadth-first order, regardless of when each was split."""
    order = list(range(num_trees))
    for node in order:
        order += (
            []
            if nodes.feature[node] == LEAF
            else [nodes.left[node], nodes.left[node] + 1]
        )
    return take(nodes._replace(left=0 * nodes.left), np.array(order))


def test_resumable_search_aggregates_shared_nodes_once(table, monkeypatch):
    node_counts = []
    original_find_cuts = growth._find_cuts
    monkeypatch.setattr(
        growth,
        "_find_cuts",
        lambda *args: node_counts.append(len(args[3].node))
        or original_find_cuts(*args),
    )
    forest = RandomForest(keyCol="key", numTrees=4, maxDepth=1, featuresPerSplit=5)
    candidates = [{forest.minLeaf: 1}, {forest.minLeaf: 2}]
    forest.predict_candidates(table, table, candidates)
    assert node_counts == [4] and forest.sharing_trees(candidates) == [[0, 1]]


def test_tree_group_votes_are_packed_before_shuffle(table, monkeypatch):
    model = RandomForest(keyCol="key", numTrees=3).fit(table)
    vote_dfs = []
    original_subtree_votes = voting._TreeGroupScorer.subtree_votes
    expected = probabilities(model, table)
    monkeypatch.setattr(
        voting._TreeGroupScorer,
        "subtree_votes",
        lambda *args: vote_dfs.append(original_subtree_votes(*args)) or vote_dfs[-1],
    )
    monkeypatch.setattr(ForestModel, "_fits_broadcast", lambda model: False)
    np.testing.assert_allclose(
        probabilities(model, table.coalesce(2)), expected, atol=1e-11
    )
    assert 0 < vote_dfs[0].count() < len(expected) / 4


def test_router_skips_subtrees_without_target_nodes():
    router = Router(
        np.array([0, 0, 0, *[LEAF] * 4]),
        np.array([1.5, 0.5, 2.5, 0, 0, 0, 0]),
        np.arange(1, 15, 2),
    )
    final_nodes = router.towards(np.array([4])).descend(
        np.arange(4.0)[None], np.arange(4), np.zeros(4, dtype=int)
    )
    assert list(final_nodes) == [3, 4, 2, 2]


def test_argsort_rows_is_exact_when_leading_bits_collide():
    random_keys = np.random.default_rng(0).integers(
        0, 1 << 64, (50, 28), dtype=np.uint64
    )
    random_keys[::7] >>= 34
    np.testing.assert_array_equal(
        splits._argsort_rows(random_keys), random_keys.argsort(axis=1)
    )
