"""In-memory tree nodes and the table format that stores a forest of any size.

A tree with no depth limit grows with the data, so a forest is stored as a table of chunks. Each
group of trees (``grove``) has one ``CROWN`` chunk holding the top levels of its trees. A leaf of
that chunk may continue as a subtree, stored in a chunk whose ``batch`` is the leaf's ``left`` value.
"""

import io
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabwright.operators.routing import LEAF, Router
from tabwright.runtime.arrays import run_starts

TREE_CHUNK_SCHEMA = (
    "grove bigint, batch bigint, size bigint, roots array<bigint>, nodes binary"
)
CROWN = NO_BATCH = -1
UNLIMITED_DEPTH = np.iinfo(np.int32).max

# Number of (row, tree) pairs processed at once, small enough to fit in the CPU cache.
ENTRIES_PER_BATCH = 1 << 16

# A stream of index pairs, in chunks of two parallel arrays.
IndexPairs = Iterator[tuple[np.ndarray, np.ndarray]]


class Nodes(NamedTuple):
    """Tree nodes as parallel arrays, including each node's distinct row count (``rows``) and class ``counts``."""

    tree: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @staticmethod
    def leaves(tree: np.ndarray, depth: np.ndarray, totals: np.ndarray) -> "Nodes":
        """Create leaf nodes. Each row of ``totals`` holds a leaf's class counts followed by its row count."""
        size, totals = len(tree), totals.astype(np.int64)
        leaf_defaults = np.full(size, LEAF), np.zeros(size), np.full(size, NO_BATCH)
        return Nodes(tree, depth, *leaf_defaults, totals[:, -1], totals[:, :-1])

    @property
    def router(self) -> Router:
        return Router(self.feature, self.threshold, self.left)

    def shares(self, class_weights: np.ndarray) -> np.ndarray:
        """Return each node's weighted class probabilities, which are uniform for a tree that sampled no rows."""
        weighted = self.counts * class_weights
        weighted[self.rows == 0] = 1
        return weighted / weighted.sum(axis=1, keepdims=True)


class TreeChunk(NamedTuple):
    """Either top trees that start at ``roots``, or subtrees whose first nodes continue the top-tree leaves ``roots``."""

    grove: int
    batch: int
    roots: np.ndarray
    nodes: Nodes

    def as_row(self) -> dict:
        """Serialise the chunk to a ``TREE_CHUNK_SCHEMA`` row, with its node arrays in compressed ``.npy`` format."""
        buffer = io.BytesIO()
        for values in self.nodes:
            storage_dtype = (
                values.dtype
                if values.dtype.kind == "f"
                else np.min_scalar_type(-2 - values.max())
            )
            np.save(buffer, values.astype(storage_dtype), allow_pickle=False)
        size = len(self.nodes.tree)
        compressed = zlib.compress(buffer.getvalue(), 1)
        return {
            "grove": self.grove,
            "batch": self.batch,
            "size": size,
            "roots": self.roots,
            "nodes": compressed,
        }


def read_tree_chunks(table: pa.Table | pa.RecordBatch) -> Iterator[TreeChunk]:
    for row in table.to_pylist():
        buffer = io.BytesIO(zlib.decompress(row["nodes"]))
        nodes = Nodes(*(np.load(buffer, allow_pickle=False) for _ in Nodes._fields))
        nodes = nodes._replace(left=nodes.left.astype(np.intp))
        yield TreeChunk(row["grove"], row["batch"], np.array(row["roots"]), nodes)


def row_tree_pairs(
    num_rows: int, trees: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cross product of rows and trees in batches of (row indices repeated once per tree, trees)."""
    trees_per_batch = max(1, ENTRIES_PER_BATCH // max(num_rows, 1))
    row_idx = np.tile(np.arange(num_rows), min(trees_per_batch, len(trees)))
    for start in range(0, len(trees), trees_per_batch):
        tree_batch = trees[start : start + trees_per_batch]
        yield row_idx[: num_rows * len(tree_batch)], tree_batch


def traverse_trees(
    router: Router, columns: np.ndarray, roots: np.ndarray
) -> IndexPairs:
    """Route every row from each of ``roots`` and yield the resulting (row, leaf) pairs."""
    for row_idx, root_batch in row_tree_pairs(columns.shape[1], roots):
        yield row_idx, router.descend(
            columns, row_idx, router.head_start(columns, root_batch)
        )


def distinct_batch_rows(num_rows: int, pairs: IndexPairs) -> IndexPairs:
    """Deduplicate (batch, row) pairs, so a row is shuffled once per batch however many subtrees need it."""
    distinct_keys = _distinct(
        np.concatenate(
            [_distinct(batch_ids * num_rows + row_idx) for batch_ids, row_idx in pairs]
        )
    )
    for start in range(0, len(distinct_keys), ENTRIES_PER_BATCH):
        yield np.divmod(distinct_keys[start : start + ENTRIES_PER_BATCH], num_rows)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, because the hashing in ``np.unique`` is slow for high-cardinality integers."""
    values = np.sort(values)
    return values.take(run_starts(values))
