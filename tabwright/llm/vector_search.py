"""Approximate nearest neighbour search by cosine similarity, using best-bin-first traversal of a k-means tree.

The tree is fitted on a bounded sample and broadcast. Rows are partitioned by leaf into shards of
bounded size, and each query is routed to the shards holding the leaves it probes. The number of
probes is increased until recall, measured against brute-force search, reaches the target.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.values import column
from tabwright.llm.kmeans_tree import KMeansTree
from tabwright.llm.support.frames import (
    IntermediateTables,
    hash_sample,
    configure_executors,
)
from tabwright.llm.support.keys import lengths_to_offsets, concat_ranges
from tabwright.runtime import bounds
from tabwright.runtime.arrays import run_starts, to_matrix

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, leaf long"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MAX_MATRIX_CELLS = 1 << 20
# Bound on a cosine's rounding error in a matrix product. Candidates this close to the cutoff are rescored pairwise.
_ROUNDING_TOLERANCE = 1e-9
_PROBE_GROWTH_FACTOR = 1.1


@dataclass(frozen=True)
class SearchSettings:
    """Index and search settings.

    ``sample_rows`` and ``sample_bytes`` cap the tree's training sample. Recall is measured on up to
    ``calibration_queries`` queries.
    """

    recall: float = 0.95
    branching: int = 16
    leaf_size: int = 24
    sample_rows: int = 100_000
    sample_bytes: int = 32 << 20
    calibration_queries: int = 400
    shard_bytes: int = 32 << 20


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score`` for each query's top ``k`` matches.

    A query never matches a row with its own key, and gets all rows if there are fewer than ``k``.
    Ties are broken by the smaller key. Rows are excluded if the key is null or if the vector is null,
    is all zeros, contains a null or non-finite value, or does not have the most common dimension.
    Duplicate keys are resolved by keeping the lexicographically smallest vector. Other columns are
    ignored, and empty inputs produce an empty result.
    """
    valid_df = _filter_valid_vectors(vectors, key_col, vector_col)
    most_common = (
        valid_df.groupBy(F.size("vector").alias("width"))
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    if most_common is None:
        return bounds.local_table(vectors.sparkSession, [], _RESULT_SCHEMA)
    width = most_common.width

    def filter_and_deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.filter(F.size("vector") == width)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )

    index = TreeIndex(filter_and_deduplicate(valid_df), width, settings)
    queries_df = filter_and_deduplicate(
        _filter_valid_vectors(queries, key_col, vector_col)
    )
    return index.search(queries_df, k, index.calibrate(queries_df, k).visits)


class Calibration(NamedTuple):
    visits: int
    recall: float


class TreeIndex:
    """An index of rows with a unique ``id`` and a finite, non-zero ``vector`` of length ``width``."""

    def __init__(self, rows: DataFrame, width: int, settings: SearchSettings):
        spark = rows.sparkSession
        configure_executors(spark)
        self._width, self._settings = width, settings
        sample_rows = max(
            1, min(settings.sample_rows, settings.sample_bytes // (8 * width))
        )
        sample = _Vectors.of(
            hash_sample(rows, "id", sample_rows, rows.count()).toArrow(), width
        ).unit
        self._tree = tree = spark.sparkContext.broadcast(
            KMeansTree(sample, settings.branching, settings.leaf_size)
        )

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "leaf", pa.array(tree.value.leaf_of(_Vectors.of(batch, width).unit))
                )

        assigned_df = rows.mapInArrow(
            assign_leaves, "id long, vector array<double>, leaf long"
        )
        self._rows = IntermediateTables(spark, "vector-index").store(
            assigned_df, "rows"
        )
        leaf_counts = self._rows.groupBy("leaf").count().toArrow()
        self._sizes = np.zeros(tree.value.leaves, np.int64)
        self._sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()

    def calibrate(self, queries: DataFrame, k: int) -> Calibration:
        """Increase the probe count until recall on a query sample exceeds the target by two standard errors."""
        width, tree = self._width, self._tree.value
        sample_df = hash_sample(
            queries, "id", self._settings.calibration_queries, queries.count()
        )
        query_vectors = _Vectors.of(sample_df.toArrow(), width)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                full_scan = [(np.arange(len(query_vectors.ids)), slice(0, len(batch)))]
                yield _search_leaves(
                    query_vectors,
                    _Vectors.of(batch, width),
                    batch["leaf"].to_numpy(),
                    full_scan,
                    k,
                )

        ground_truth = _top_k_per_query(
            self._rows.mapInArrow(search_brute_force, _CANDIDATE_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return Calibration(1, 1.0)
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        required_probes = np.empty(len(ground_truth), np.int64)
        for query_id, query in zip(query_vectors.ids, query_vectors.unit):
            probe_rank = (
                np.argsort(np.fromiter(tree.best_bins_first(query), np.int64)) + 1
            )
            required_probes[query_ids == query_id] = probe_rank[
                leaves[query_ids == query_id]
            ]

        query = np.unique(query_ids, return_inverse=True)[1]
        n_probes = 1
        while True:
            recalls = np.bincount(query, required_probes <= n_probes) / np.bincount(
                query
            )
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
                self._settings.recall, 1
            ):
                return Calibration(n_probes, float(recalls.mean()))
            n_probes = math.ceil(n_probes * _PROBE_GROWTH_FACTOR)

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return each query's top ``k`` rows from its first ``n_probes`` leaves, probing more if they hold too few."""
        spark = queries.sparkSession
        width = self._width
        tree = self._tree
        leaf_sizes = self._sizes
        n_tasks = bounds.task_count(
            spark,
            int(leaf_sizes.sum()),
            max(1, self._settings.shard_bytes // (8 * width)),
        )
        first_shard, shard_counts = _shards(
            leaf_sizes, math.ceil(leaf_sizes.sum() / n_tasks)
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx, query in enumerate(_Vectors.of(batch, width).unit):
                    leaves = _select_probe_leaves(
                        tree.value, query, leaf_sizes, n_probes, k + 1
                    )
                    shards = concat_ranges(first_shard[leaves], shard_counts[leaves])
                    starts = run_starts(shards)
                    probes = pa.ListArray.from_arrays(
                        np.append(starts, len(shards)),
                        np.repeat(leaves, shard_counts[leaves]),
                    )
                    replicas = batch.take(np.full(len(starts), row_idx))
                    yield replicas.append_column(
                        "shard", pa.array(shards[starts])
                    ).append_column("visits", probes)

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Each shard's indexed rows sort first and are buffered in memory; its queries are then streamed.
            for (_, is_query), group in itertools.groupby(
                _iter_shard_slices(batches), itemgetter(0)
            ):
                if not is_query:
                    table = pa.Table.from_batches(batch for _, batch in group)
                    rows = _Vectors.of(table, width)
                    leaves = table["leaf"].to_numpy()
                    continue
                for _, batch in group:
                    yield _search_leaves(
                        _Vectors.of(batch, width),
                        rows,
                        leaves,
                        _group_probes_by_leaf(batch["visits"], leaves),
                        k,
                    )

        shard_lookup = pa.table(
            {
                "leaf": np.arange(len(leaf_sizes)),
                "first": first_shard,
                "pieces": shard_counts,
            }
        )
        shard = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("pieces"))).alias(
            "shard"
        )
        sharded_df = self._rows.join(
            F.broadcast(spark.createDataFrame(shard_lookup)), "leaf"
        )
        sharded_df = sharded_df.select("id", "vector", shard, "leaf")
        schema = "id long, vector array<double>, shard long, visits array<long>"
        routed_df = queries.repartition(n_tasks, "id").mapInArrow(route_queries, schema)
        combined_df = sharded_df.unionByName(
            routed_df, allowMissingColumns=True
        ).repartition(2 * n_tasks, "shard")
        candidates_df = combined_df.sortWithinPartitions(
            "shard", F.asc_nulls_last("leaf")
        ).mapInArrow(search_shards, _CANDIDATE_SCHEMA)
        return _top_k_per_query(candidates_df, k).select(
            "query_id", "rank", "vec_id", "score"
        )


class _Vectors(NamedTuple):
    """A batch of vectors. ``scaled`` rescales each by a power of two to prevent overflow without changing cosines."""

    ids: np.ndarray
    scaled: np.ndarray
    norms: np.ndarray
    unit: np.ndarray

    @staticmethod
    def of(table: pa.Table | pa.RecordBatch, width: int) -> "_Vectors":
        matrix = to_matrix(table["vector"], width)
        scaled = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((scaled * scaled).sum(axis=1))
        return _Vectors(table["id"].to_numpy(), scaled, norms, scaled / norms[:, None])


def _filter_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        column(key_col).cast("long").alias("id"),
        column(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return typed_df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _shards(
    leaf_sizes: np.ndarray, rows_per_shard: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first shard and shard count. Small leaves share a shard and large leaves are split."""
    shard_counts = np.maximum(1, -(-leaf_sizes // rows_per_shard))
    return lengths_to_offsets(leaf_sizes)[:-1] // rows_per_shard, shard_counts


def _select_probe_leaves(
    tree: KMeansTree,
    query: np.ndarray,
    leaf_sizes: np.ndarray,
    n_probes: int,
    min_rows: int,
) -> np.ndarray:
    """Return the non-empty leaves to probe for a query, in ascending order."""
    ranked_leaves = tree.best_bins_first(query)
    leaves = list(itertools.islice(ranked_leaves, n_probes))
    n_rows = leaf_sizes[leaves].sum()
    while n_rows < min_rows and (leaf := next(ranked_leaves, None)) is not None:
        leaves.append(leaf)
        n_rows += leaf_sizes[leaf]
    leaves = np.sort(leaves)
    return leaves[leaf_sizes[leaves] > 0]


def _iter_shard_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Yield batch slices keyed by (shard, is_query), skipping queries routed to shards with no indexed rows."""
    loaded_shard = None
    for batch in batches:
        group_keys = 2 * batch["shard"].to_numpy() + batch["leaf"].is_null().to_numpy(
            zero_copy_only=False
        )
        for start, stop in itertools.pairwise([*run_starts(group_keys), len(batch)]):
            shard, is_query = divmod(int(group_keys[start]), 2)
            loaded_shard = loaded_shard if is_query else shard
            if shard == loaded_shard:
                yield (shard, bool(is_query)), batch[start:stop]


def _group_probes_by_leaf(
    probes: pa.ListArray, row_leaves: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    """Return the query indices and row slice for each probed leaf."""
    leaves = probes.flatten().to_numpy()
    order = np.argsort(leaves, kind="stable")
    leaves, query_idx = (
        leaves[order],
        np.repeat(np.arange(len(probes)), probes.value_lengths())[order],
    )
    starts = run_starts(leaves)
    row_starts, row_stops = (
        np.searchsorted(row_leaves, leaves[starts], side) for side in ("left", "right")
    )
    return zip(np.split(query_idx, starts[1:]), map(slice, row_starts, row_stops))


def _search_leaves(
    queries: _Vectors,
    rows: _Vectors,
    leaves: np.ndarray,
    probes: Iterable[tuple[np.ndarray, slice]],
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` matches within the row ranges it probes."""
    top_scores = np.full((len(queries.ids), k), -2.0)
    candidates = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for leaf_queries, row_slice in probes:
        chunk_size = max(
            1, _MAX_MATRIX_CELLS // max(1, row_slice.stop - row_slice.start)
        )
        for chunk in (
            leaf_queries[i : i + chunk_size]
            for i in range(0, len(leaf_queries), chunk_size)
        ):
            cosines = queries.unit[chunk] @ rows.unit[row_slice].T
            cosines[queries.ids[chunk, None] == rows.ids[row_slice]] = -np.inf
            top_scores[chunk] = chunk_top = np.partition(
                np.hstack([top_scores[chunk], cosines]), -k, axis=1
            )[:, -k:]
            query_idx, row_idx = np.nonzero(
                cosines >= chunk_top[:, :1] - _ROUNDING_TOLERANCE
            )
            candidates.append(np.stack([chunk[query_idx], row_slice.start + row_idx]))
            n_pending += len(query_idx)
            if n_pending > _MAX_MATRIX_CELLS:
                candidates = [_top_k_pairs(queries, rows, np.hstack(candidates), k)[0]]
                n_pending = 0
    (query_idx, row_idx), scores = _top_k_pairs(queries, rows, np.hstack(candidates), k)
    columns = {
        "query_id": queries.ids[query_idx],
        "vec_id": rows.ids[row_idx],
        "score": scores,
        "leaf": leaves[row_idx],
    }
    return pa.record_batch(columns)


def _top_k_pairs(
    queries: _Vectors, rows: _Vectors, pairs: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` (query, row) pairs and their cosines. Identical vectors get identical scores."""
    chunks = np.array_split(
        pairs, 1 + pairs.shape[1] * rows.scaled.shape[1] // _MAX_MATRIX_CELLS, axis=1
    )
    dots = np.concatenate(
        [
            (queries.scaled[query_idx] * rows.scaled[row_idx]).sum(axis=1)
            for query_idx, row_idx in chunks
        ]
    )
    query_idx, row_idx = pairs
    scores = dots / (queries.norms[query_idx] * rows.norms[row_idx])
    order = np.lexsort((rows.ids[row_idx], -scores, query_idx))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pairs[:, top_idx], scores[top_idx]


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k)
