"""Score rows with a forest: map-side if the forest can be broadcast, otherwise by joining the rows to it."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tabwright.learners.nodes import (
    CROWN,
    NO_BATCH,
    UNLIMITED_DEPTH,
    Nodes,
    TreeChunk,
    distinct_batch_rows,
    read_tree_chunks,
    traverse_trees,
)
from tabwright.operators.joins import cogroup_in_pieces
from tabwright.operators.routing import LEAF, Router
from tabwright.runtime import bounds
from tabwright.runtime.arrays import (
    concat,
    from_bytes,
    run_starts,
    to_bytes,
    to_columns,
    to_lists,
)

WALKS_PER_TASK = 1_000_000
# Approximate node limit per shard. A shard is a range of subtree batches that are scored together.
NODES_PER_SHARD = 2_000_000
# Maximum size of a vote bucket, which groups the votes for a range of row ids for aggregation.
VOTE_BUCKET_BYTES = 64 << 20
_VOTE_BUCKETS_PER_TASK = 32

_ROUTED_ROW_SCHEMA = "shelf bigint, row_id bigint, features binary"
_VOTE_SCHEMA = "urn bigint, votes binary"
_PROBABILITY_SCHEMA = "row_id bigint, view int, shares array<double>"

# Probabilities quantised to this scale sum exactly, so identical rows get identical votes in any summation order.
_PROBABILITY_SCALE = 2.0**40


class ForestView(NamedTuple):
    """A sub-forest of a trained forest: a contiguous range of its trees, optionally pruned."""

    first_tree: int
    trees: int
    max_depth: int = UNLIMITED_DEPTH
    min_split: int = 0

    def includes(self, tree_ids: np.ndarray) -> np.ndarray:
        return (tree_ids >= self.first_tree) & (tree_ids < self.first_tree + self.trees)

    def pruned(self, nodes: "Nodes | WholeForest") -> Router:
        should_stop = (nodes.depth >= self.max_depth) | (nodes.rows < self.min_split)
        return nodes.router._replace(
            feature=np.where(should_stop, LEAF, nodes.router.feature)
        )


class WholeForest(NamedTuple):
    """A forest assembled from all its chunks. Calling it returns each row's mean leaf class probabilities."""

    router: Router
    roots: np.ndarray
    shares: np.ndarray
    depth: np.ndarray
    rows: np.ndarray

    @staticmethod
    def of(pieces: Sequence[TreeChunk], class_weights: np.ndarray) -> "WholeForest":
        """Concatenate the chunks, replacing each crown leaf that has a subtree with that subtree's root split."""
        pieces = sorted(pieces, key=lambda chunk: (chunk.grove, chunk.batch))
        offsets = np.cumsum([0] + [len(chunk.nodes.tree) for chunk in pieces])
        nodes = concat(
            [
                chunk.nodes._replace(left=chunk.nodes.left + offset)
                for chunk, offset in zip(pieces, offsets)
            ]
        )
        roots, crown_offset = [], 0
        for chunk, offset in zip(pieces, offsets):
            if chunk.batch == CROWN:
                crown_offset = offset
                roots.append(chunk.roots + offset)
                continue
            for values in nodes.router:
                values[chunk.roots + crown_offset] = values[
                    offset : offset + len(chunk.roots)
                ]
        return WholeForest(
            nodes.router,
            np.concatenate(roots),
            nodes.shares(class_weights),
            nodes.depth,
            nodes.rows,
        )

    def as_seen_by(self, view: ForestView) -> "WholeForest":
        return self._replace(
            router=view.pruned(self),
            roots=self.roots[view.first_tree : view.first_tree + view.trees],
        )

    def __call__(self, columns: np.ndarray) -> np.ndarray:
        row_count = columns.shape[1]
        votes = np.zeros((row_count, self.shares.shape[1]))
        for _, leaves in traverse_trees(self.router, columns, self.roots):
            for tree_leaves in leaves.reshape(-1, max(row_count, 1)):
                votes += self.shares.take(tree_leaves, axis=0)
        return votes / len(self.roots)


def predict_proba_by_join(
    rows: DataFrame,
    pieces: DataFrame,
    group_count: int,
    views: Sequence[ForestView],
    class_weights: np.ndarray,
    width: int,
) -> DataFrame:
    """Return the class probabilities (``shares``) for each ``row_id`` and ``view`` (an index into ``views``).

    ``rows`` has ``row_id`` and a ``features`` array and is scanned several times. Only the crowns (the
    top levels of the trees) are broadcast. A row whose path continues below a crown is shuffled to the
    shards that hold its subtrees. Votes far outnumber rows, so they are packed by bucket (``urn``).
    """
    spark = rows.sparkSession
    row_count = rows.count()
    partial_votes = []
    # A row has at most one vote from each tree of each view.
    vote_dtype = _vote_dtype(len(class_weights))
    tree_counts = np.array([view.trees for view in views])
    rows_per_bucket = max(
        1, VOTE_BUCKET_BYTES // (vote_dtype.itemsize * int(tree_counts.sum()))
    )
    for group_id in range(group_count):
        group_chunks = pieces.where(F.col("grove") == group_id)
        crown, sharded_subtrees = _assign_subtree_shards(group_chunks)
        scorer = _TreeGroupScorer(
            spark.sparkContext.broadcast(crown),
            views,
            class_weights,
            width,
            rows_per_bucket,
        )
        task_count = bounds.task_count(
            spark, row_count * len(crown.roots), WALKS_PER_TASK
        )
        by_shard = cogroup_in_pieces(
            rows, row_count, scorer.send, sharded_subtrees, "shelf", task_count
        )
        partial_votes += [scorer.crown_votes(rows), scorer.subtree_votes(by_shard)]

    def aggregate_votes(bucket: pa.Table) -> pa.Table:
        votes = np.frombuffer(b"".join(bucket["votes"].to_pylist()), vote_dtype)
        first_id = bucket["urn"][0].as_py() * rows_per_bucket
        keys = (votes["row_id"] - first_id) * len(views) + votes["view"]
        distinct_keys = np.flatnonzero(np.bincount(keys))
        row, view = np.divmod(distinct_keys, len(views))
        probs = np.array(
            [
                np.bincount(keys, weights).take(distinct_keys)
                for weights in votes["shares"].T
            ]
        ) / tree_counts.take(view)
        return pa.table(
            {
                "row_id": first_id + row,
                "view": view.astype(np.int32),
                "shares": to_lists(probs.T),
            }
        )

    task_count = bounds.task_count(
        spark, row_count, _VOTE_BUCKETS_PER_TASK * rows_per_bucket
    )
    by_bucket = (
        reduce(DataFrame.union, partial_votes)
        .repartition(task_count, "urn")
        .groupBy("urn")
    )
    return by_bucket.applyInArrow(aggregate_votes, _PROBABILITY_SCHEMA)


def _vote_dtype(classes: int) -> np.dtype:
    return np.dtype(
        [("row_id", np.int64), ("view", np.int64), ("shares", np.float64, (classes,))]
    )


def _assign_subtree_shards(grove: DataFrame) -> tuple[TreeChunk, DataFrame]:
    """Return a tree group's crown, with leaves remapped from batch to shard, and its subtrees with their shard (``shelf``)."""
    spark = grove.sparkSession
    subtrees = grove.where(F.col("batch") != CROWN)
    (crown,) = read_tree_chunks(grove.where(F.col("batch") == CROWN).toArrow())
    batches = (
        subtrees.groupBy("batch")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("batch")
    )
    sizes = batches["size"].to_numpy()
    shard_ids = (np.cumsum(sizes) - sizes) // min(
        NODES_PER_SHARD, sizes.sum() // spark.sparkContext.defaultParallelism + 1
    )
    has_subtree = (crown.nodes.feature == LEAF) & (crown.nodes.left != NO_BATCH)
    crown.nodes.left[has_subtree] = shard_ids[crown.nodes.left[has_subtree]]
    shard_lookup = bounds.local_table(
        spark, enumerate(shard_ids.tolist()), "batch bigint, shelf bigint"
    )
    return crown, subtrees.join(F.broadcast(shard_lookup), "batch")


@dataclass(frozen=True)
class _TreeGroupScorer:
    """Scores rows against one tree group using its broadcast crown."""

    crown: Broadcast
    views: Sequence[ForestView]
    class_weights: np.ndarray
    width: int
    urn_rows: int

    def crown_votes(self, rows: DataFrame) -> DataFrame:
        """Return the votes of the trees in which a row's decision path ends within the crown."""
        return rows.mapInArrow(
            lambda batches: chain.from_iterable(map(self._in_crown, batches)),
            _VOTE_SCHEMA,
        )

    def send(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every shard that holds a subtree it reaches."""
        return rows.mapInArrow(
            lambda batches: chain.from_iterable(map(self._addressed, batches)),
            _ROUTED_ROW_SCHEMA,
        )

    def subtree_votes(self, by_shard: PandasCogroupedOps) -> DataFrame:
        """Return the votes of each shard's subtrees for the rows routed to that shard."""
        return by_shard.applyInArrow(
            lambda routed_rows, subtrees: self._in_subtrees(routed_rows, subtrees),
            _VOTE_SCHEMA,
        )

    def _in_crown(self, rows: pa.RecordBatch) -> list[pa.RecordBatch]:
        crown = self.crown.value.nodes
        roots = self.crown.value.roots
        probs = _quantise_probabilities(crown.shares(self.class_weights))
        probs[(crown.feature == LEAF) & (crown.left != NO_BATCH)] = 0
        accumulator = _VoteAccumulator(
            rows["row_id"].to_numpy(),
            to_columns(rows["features"], self.width),
            len(self.class_weights),
        )
        for view_index, view in enumerate(self.views):
            for row, leaf in traverse_trees(
                view.pruned(crown),
                accumulator.columns,
                roots[view.includes(crown.tree[roots])],
            ):
                accumulator.cast(view_index, row, probs.take(leaf, axis=0))
        return accumulator.result(self.urn_rows).to_batches()

    def _addressed(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        router = self.crown.value.nodes.router
        roots = self.crown.value.roots
        ids = rows["row_id"].to_numpy()
        columns = to_columns(rows["features"], self.width)
        shard_row_pairs = (
            (router.left.take(leaf), row)
            for row, leaf in traverse_trees(router, columns, roots)
        )
        for shard, row in distinct_batch_rows(len(rows), shard_row_pairs):
            shard, row = shard[shard != NO_BATCH], row[shard != NO_BATCH]
            features = to_bytes(columns.take(row, axis=1).T)
            yield pa.record_batch(
                {"shelf": shard, "row_id": ids[row], "features": features}
            )

    def _in_subtrees(self, routed_rows: pa.Table, subtrees: pa.Table) -> pa.Table:
        crown = self.crown.value.nodes
        roots = self.crown.value.roots
        columns = from_bytes(routed_rows["features"], self.width, np.float64).T.copy()
        accumulator = _VoteAccumulator(
            routed_rows["row_id"].to_numpy(), columns, len(self.class_weights)
        )
        reachable = [_reachable_node_mask(crown, view) for view in self.views]
        strictest_first = sorted(
            enumerate(self.views),
            key=lambda item: (-item[1].min_split, item[1].max_depth),
        )

        # A small cache is enough because a tree's chunks are close together in batch order.
        @lru_cache(maxsize=8)
        def get_crown_leaves(tree: int) -> np.ndarray:
            return next(
                traverse_trees(crown.router, columns, roots[crown.tree[roots] == tree])
            )[1]

        root_lookup = np.full(len(crown.tree), -1)
        for chunk in read_tree_chunks(subtrees.sort_by("batch")):
            root_lookup[chunk.roots] = np.arange(len(chunk.roots))
            start_nodes = np.concatenate(
                [
                    root_lookup.take(get_crown_leaves(tree))
                    for tree in set(crown.tree[chunk.roots].tolist())
                ]
            )
            root_lookup[chunk.roots] = -1
            matches = np.flatnonzero(start_nodes >= 0)
            probs = _quantise_probabilities(chunk.nodes.shares(self.class_weights))
            row = matches % max(len(routed_rows), 1)
            start_node = start_nodes.take(matches)
            # Views with compatible pruning limits share one traversal, resuming where the stricter view stopped.
            leaf, previous_view = start_node, None
            for view_index, view in strictest_first:
                in_view = np.flatnonzero(
                    reachable[view_index][chunk.roots].take(start_node)
                )
                if not len(in_view):
                    continue
                if (
                    previous_view is None
                    or view.max_depth < previous_view.max_depth
                    or view.min_split > previous_view.min_split
                ):
                    leaf = start_node.copy()
                view_rows, previous_view = row.take(in_view), view
                leaf[in_view] = view_leaves = view.pruned(chunk.nodes).descend(
                    columns, view_rows, leaf.take(in_view)
                )
                accumulator.cast(view_index, view_rows, probs.take(view_leaves, axis=0))
        return accumulator.result(self.urn_rows)


class _VoteAccumulator:
    """Pre-aggregates votes within a task, so that each row has a single vote per view."""

    def __init__(self, ids: np.ndarray, columns: np.ndarray, classes: int):
        self.ids, self.columns = ids, columns
        self.votes = {0: np.zeros((classes, len(ids)))}

    def cast(self, view: int, row: np.ndarray, shares: np.ndarray) -> None:
        if view not in self.votes:
            self.votes[view] = np.zeros_like(self.votes[0])
        for class_votes, class_probs in zip(self.votes[view], shares.T):
            np.add.at(class_votes, row, class_probs)

    def result(self, rows_per_bucket: int) -> pa.Table:
        """Return the votes, packed into one binary value per view and bucket."""
        order = np.argsort(self.ids, kind="stable")
        bucket_ids = []
        packed_votes = []
        for view, sums in self.votes.items():
            row = order[sums.any(axis=0).take(order)]
            votes = np.empty(len(row), _vote_dtype(len(sums)))
            votes["row_id"], votes["view"], votes["shares"] = (
                self.ids.take(row),
                view,
                sums.take(row, axis=1).T,
            )
            bucket = votes["row_id"] // rows_per_bucket
            starts = run_starts(bucket)
            bucket_ids += bucket[starts].tolist()
            packed_votes += [
                bucket_votes.tobytes() for bucket_votes in np.split(votes, starts)[1:]
            ]
        return pa.table(
            {
                "urn": pa.array(bucket_ids, pa.int64()),
                "votes": pa.array(packed_votes, pa.binary()),
            }
        )


def _reachable_node_mask(crown: Nodes, view: ForestView) -> np.ndarray:
    """Return a boolean mask of the crown nodes that belong to the view."""
    router = view.pruned(crown)
    reachable = crown.depth == 0
    left = router.left[router.feature != LEAF]
    reachable[left] = reachable[left + 1] = True
    return reachable & view.includes(crown.tree)


def _quantise_probabilities(shares: np.ndarray) -> np.ndarray:
    return np.rint(shares * _PROBABILITY_SCALE) / _PROBABILITY_SCALE
