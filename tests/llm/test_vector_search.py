import numpy as np
import pytest

from tabwright.llm import queries
from tabwright.llm.kmeans_tree import KMeansTree
from tabwright.llm.vector_search import SearchSettings, TreeIndex, nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def recall(neighbours, matrix, k):
    """Return recall@k against brute-force search and verify each score. Vector IDs must be row indices of `matrix`."""
    points, hits = unit(matrix), 0
    for row in neighbours:
        similarities = points @ points[row.query_id]
        assert (
            row.score == pytest.approx(similarities[row.vec_id], abs=1e-12)
            and row.vec_id != row.query_id
        )
        hits += row.score >= np.sort(np.delete(similarities, row.query_id))[-k] - 1e-12
    return hits / len(neighbours)


def test_embedding_neighbours_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = sorted(spark.read.parquet(f"{data_dir}/embeddings.parquet").collect())
    neighbours = sorted(queries.embedding_neighbours(spark, data_dir).collect())
    assert [row[:2] for row in neighbours] == [
        (row.vec_id, rank) for row in rows[::50] for rank in range(1, 6)
    ]
    assert recall(neighbours, np.array([row.embedding for row in rows]), 5) >= 0.95


def test_clustered_vectors_need_few_probes_and_recall_holds_out_of_sample(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(60, 16))[rng.integers(60, size=6_000)] + 0.2 * rng.normal(
        size=(6_000, 16)
    )
    vectors_df = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "id long, vector array<double>"
    )
    index = TreeIndex(
        vectors_df, 16, SearchSettings(sample_rows=2_000, calibration_queries=100)
    )
    queries_df = vectors_df.filter("id % 10 = 0")
    calibration = index.calibrate(queries_df, 5)
    assert calibration.recall >= 0.95 and calibration.visits < 10
    assert (
        recall(index.search(queries_df, 5, calibration.visits).collect(), matrix, 5)
        >= 0.9
    )


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = unit(np.random.default_rng(1).normal(size=(500, 8)))
    tree = KMeansTree(points, branching=4, leaf_size=10)
    for point, leaf in zip(points[:20], tree.leaf_of(points)):
        order = list(tree.best_bins_first(point))
        assert order[0] == leaf and sorted(order) == list(range(tree.leaves))


def test_ties_in_split_skewed_leaf_are_broken_by_lowest_id(spark):
    matrix = np.random.default_rng(2).normal(size=(900, 7))
    matrix[::3] = matrix[0]
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    neighbours = sorted(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id IN (3, 600)"), 3
        ).collect()
    )
    assert [row.vec_id for row in neighbours] == [0, 6, 9, 0, 3, 6]


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
        (3, [-1.0, 0.0]),
    ]
    rows = [
        (*row, 0)
        for row in [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    ]
    vectors_df = spark.createDataFrame(rows, f"{VECTOR_SCHEMA}, score int")
    neighbours = sorted(nearest_neighbours(vectors_df, vectors_df, 5).collect())
    assert [(row.query_id, row.vec_id) for row in neighbours] == [
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 3),
        (3, 2),
        (3, 1),
    ]
    assert neighbours[0].score == pytest.approx(0.5**0.5)
    assert nearest_neighbours(vectors_df.limit(0), vectors_df, 5).collect() == []
    assert nearest_neighbours(vectors_df, vectors_df.limit(0), 5).collect() == []
