"""Vectorised binary tree traversal, shared by the forests and the neighbour index."""

from typing import NamedTuple

import numpy as np

LEAF = -1

# Cost model: a full column scan costs as much as num_rows / _ROWS_PER_LOOKUP + _FIXED_LOOKUPS row lookups.
_ROWS_PER_LOOKUP, _FIXED_LOOKUPS = 12, 600


class Router(NamedTuple):
    """Binary tree nodes stored as parallel arrays.

    A row goes to child ``left`` if its ``feature`` value is at most ``threshold``, and otherwise to
    ``left + 1``. A node whose feature is ``LEAF`` has no children.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    def descend(
        self, columns: np.ndarray, rows: np.ndarray, start_nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaf each of ``rows`` reaches from its start node. ``columns`` has shape (features, rows)."""
        leaf_ids = start_nodes.astype(np.intp)
        active = np.flatnonzero(self.feature.take(leaf_ids) != LEAF)
        nodes, rows = leaf_ids.take(active), rows.take(active)
        while len(active):
            feature = self.feature.take(nodes)
            finished = np.flatnonzero(feature == LEAF)
            # Compacting copies all remaining rows, so defer it until enough rows have reached a leaf.
            if 4 * len(finished) > len(nodes):
                leaf_ids[active] = nodes
                unfinished, finished = np.flatnonzero(feature != LEAF), finished[:0]
                active, nodes, rows, feature = (
                    values.take(unfinished) for values in (active, nodes, rows, feature)
                )
            values = columns.take(feature * np.intp(columns.shape[1]) + rows)
            leaves, nodes = nodes.take(finished), self.left.take(nodes) + (
                values > self.threshold.take(nodes)
            )
            nodes[finished] = leaves
        return leaf_ids

    def towards(self, nodes: np.ndarray) -> "Router":
        """Return a pruned router that splits only at ancestors of ``nodes``, so all other rows stop early."""
        internal_nodes = np.flatnonzero(self.feature != LEAF)
        parents = np.full(len(self.left), -1)
        parents[self.left[internal_nodes]] = parents[self.left[internal_nodes] + 1] = (
            internal_nodes
        )
        feature = np.full_like(self.feature, LEAF)
        while len(nodes):
            nodes = parents[nodes]
            nodes = nodes[(nodes >= 0) & (feature[nodes] == LEAF)]
            feature[nodes] = self.feature[nodes]
        return self._replace(feature=feature)

    def head_start(self, columns: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Return a start node for ``descend`` for every (root, row) pair, ordered by root.

        Nodes that receive a large fraction of the rows are traversed here using full column scans.
        """
        num_rows = columns.shape[1]
        min_scan_rows = num_rows // _ROWS_PER_LOOKUP + _FIXED_LOOKUPS
        if num_rows < min_scan_rows:
            return roots.repeat(num_rows)
        start_nodes = np.empty((len(roots), num_rows), dtype=np.intp)
        for root, tree_start_nodes in zip(roots.tolist(), start_nodes):
            nodes = [root]
            row_slots = np.zeros(num_rows, dtype=np.uint8)
            stack = [(0, np.ones(num_rows, dtype=bool), num_rows)]
            while stack and len(nodes) <= np.iinfo(row_slots.dtype).max:
                slot, node_mask, count = stack.pop()
                node = nodes[slot]
                if count < min_scan_rows or self.feature[node] == LEAF:
                    continue
                right_mask = node_mask & (
                    columns[self.feature[node]] > self.threshold[node]
                )
                right_count = np.count_nonzero(right_mask)
                row_slots += right_mask.view(np.uint8) * np.uint8(len(nodes) - slot)
                stack += [
                    (slot, node_mask ^ right_mask, count - right_count),
                    (len(nodes), right_mask, right_count),
                ]
                nodes[slot] = self.left[node]
                nodes.append(self.left[node] + 1)
            np.array(nodes, dtype=np.intp).take(
                row_slots, out=tree_start_nodes, mode="clip"
            )
        return start_nodes.ravel()
