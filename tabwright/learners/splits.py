"""Vectorised split finding for one tree level, across all open nodes of many trees.

At each level, ``propose`` samples features for each open node, ``build_histograms`` counts rows by
bin and class, ``search`` finds each node's best split, and ``apply_splits`` creates the children.
Histograms hold integer counts that sum across blocks, and each random value is a hash of the node's
path. A tree is therefore independent of partitioning, and a shallower tree is the top of a deeper one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np

from tabwright.learners.base import Examples
from tabwright.learners.binning import Bins
from tabwright.learners.cuts import BestSplits, CutSearch, Spans
from tabwright.learners.nodes import Nodes
from tabwright.operators.routing import LEAF
from tabwright.runtime.arrays import (
    KeyedSums,
    concat,
    splitmix64,
    run_lengths,
    run_starts,
    take,
)

_STRIDE = np.uint64(0x9E3779B97F4A7C15)
DRAW_BITS = 4
# One double packs a cell's sample count into this many low bits, and its row count into the bits above.
_DRAW_SUM_BITS = 28
# One bin for each side of a random threshold.
_BINARY_BINS = Bins.of_values([np.arange(2.0)])


class TreeLimits(NamedTuple):
    """The seed and stopping criteria of each tree."""

    seed: np.ndarray
    max_depth: np.ndarray
    min_split: np.ndarray
    min_leaf: np.ndarray


@dataclass(frozen=True)
class SplitConfig:
    """Split search settings. With ``bins``, every split of a feature is evaluated; otherwise one random split is."""

    trees: TreeLimits
    width: int
    features_per_split: int
    class_weights: np.ndarray
    criterion: str
    bootstrap: bool
    bins: Bins | None

    @cached_property
    def bin_bits(self) -> int:
        return (
            1
            if self.bins is None
            else int(np.diff(self.bins.starts).max() - 1).bit_length()
        )

    @property
    def label_bits(self) -> int:
        return (len(self.class_weights) - 1).bit_length()


class Frontier(NamedTuple):
    """The open nodes. ``attempt`` counts the feature samples that produced no valid split for a node."""

    node: np.ndarray
    seed: np.ndarray
    attempt: np.ndarray


class NodeEntries(NamedTuple):
    """Row-to-node assignments: index in the block (``row``), frontier position (``at``) and sample count (``draws``)."""

    row: np.ndarray
    at: np.ndarray
    draws: np.ndarray


class SplitCandidates(NamedTuple):
    """Candidate features for each open node, with their thresholds when splits are random."""

    features: np.ndarray
    thresholds: np.ndarray
    min_leaf: np.ndarray


class PackedTally(NamedTuple):
    """A histogram packed for shuffling: delta-encoded keys (``steps``) and ``sums``, in the smallest dtypes that fit."""

    steps: np.ndarray
    sums: np.ndarray

    @staticmethod
    def of(histogram: KeyedSums) -> "PackedTally":
        arrays = np.diff(histogram.keys, prepend=0), histogram.sums
        return PackedTally(
            *(
                values.astype(np.min_scalar_type(int(values.max(initial=0))))
                for values in arrays
            )
        )

    @staticmethod
    def merged(parts: Sequence["PackedTally"]) -> "PackedTally":
        keys = np.concatenate([part.steps.cumsum(dtype=np.intp) for part in parts])
        sums = np.concatenate([part.sums for part in parts], axis=1)
        if keys.max(initial=0) > 8 * len(keys):
            return PackedTally.of(
                KeyedSums.merged([KeyedSums(keys, sums.astype(np.intp))])
            )
        sample_counts, row_counts = (np.bincount(keys, values) for values in sums)
        present_keys = np.flatnonzero(row_counts > 0)
        return PackedTally.of(
            KeyedSums(
                present_keys,
                np.stack(
                    [sample_counts.take(present_keys), row_counts.take(present_keys)]
                ),
            )
        )

    def unpacked(self) -> KeyedSums:
        return KeyedSums(self.steps.cumsum(dtype=np.intp), self.sums)


def generate_random_streams(seeds: np.ndarray, offset: int, count: int) -> np.ndarray:
    """Return ``count`` random values from each seed's stream, starting at ``offset``, with one row per seed."""
    return splitmix64(
        seeds[:, None]
        + np.arange(offset + 1, offset + count + 1, dtype=np.uint64) * _STRIDE
    )


class FeatureRanges:
    """Computes per-node feature ranges. Binary features, such as one-hot columns, are bit-packed eight to a byte."""

    def __init__(self, columns: np.ndarray):
        low = columns.min(axis=1, keepdims=True)
        high = columns.max(axis=1, keepdims=True)
        is_high = columns == high
        self.columns = columns
        self.is_flag = (is_high | (columns == low)).all(axis=1)
        self.low, self.high = low[self.is_flag], high[self.is_flag]
        self.bits = np.ascontiguousarray(np.packbits(is_high[self.is_flag], axis=0))

    def of(self, entries: NodeEntries, num_nodes: int) -> np.ndarray:
        """Return (-min, max) per open node and feature. The minimum is negated so that both merge by maximum."""
        order = np.argsort(
            entries.at.astype(np.min_scalar_type(num_nodes)), kind="stable"
        )
        node_idx = entries.at.take(order)
        row_idx = entries.row.take(order)
        starts = run_starts(node_idx)
        ranges = np.empty((2, len(self.columns), len(starts)))
        for feature in np.flatnonzero(~self.is_flag):
            values = self.columns[feature].take(row_idx)
            ranges[0, feature] = -np.minimum.reduceat(values, starts)
            ranges[1, feature] = np.maximum.reduceat(values, starts)
        bits = self.bits.take(row_idx, axis=1)
        for bound, sign, reducer in zip(
            ranges, (-1, 1), (np.bitwise_and, np.bitwise_or)
        ):
            is_high = np.unpackbits(
                reducer.reduceat(bits, starts, axis=1), axis=0, count=len(self.low)
            )
            bound[self.is_flag] = np.where(is_high, sign * self.high, sign * self.low)
        if len(starts) < num_nodes:
            present_ranges = ranges
            ranges = np.full((2, len(self.columns), num_nodes), -np.inf)
            ranges[..., node_idx[starts]] = present_ranges
        return ranges.swapaxes(1, 2)

    def constant_flags(self, row_idx: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a (row group, feature) mask of the binary features that are constant within each group."""
        bits = self.bits.take(row_idx, axis=1)
        is_constant = np.zeros((len(self.columns), len(starts)), dtype=bool)
        varying_bits = np.bitwise_and.reduceat(
            bits, starts, axis=1
        ) ^ np.bitwise_or.reduceat(bits, starts, axis=1)
        bit_idx = np.arange(len(self.low))
        is_constant[self.is_flag] = (
            varying_bits[bit_idx >> 3]
            & (0x80 >> (bit_idx & 7)).astype(np.uint8)[:, None]
            == 0
        )
        return is_constant.T

    def constant_measures(self, row_idx: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a (row group, feature) mask of the non-binary features that are constant within each group."""
        is_constant = np.zeros((len(self.columns), len(starts)), dtype=bool)
        non_binary_features = np.flatnonzero(~self.is_flag)
        equals_previous = np.empty((len(non_binary_features), len(row_idx)), dtype=bool)
        for feature, mask in zip(non_binary_features, equals_previous):
            values = self.columns[feature].take(row_idx)
            np.equal(values[1:], values[:-1], out=mask[1:])
        equals_previous[:, starts] = True
        is_constant[non_binary_features] = np.logical_and.reduceat(
            equals_previous, starts, axis=1
        )
        return is_constant.T


def propose(
    rules: SplitConfig,
    min_leaf: np.ndarray,
    frontier: Frontier,
    ranges: np.ndarray | None,
) -> SplitCandidates:
    """Sample candidate features. Given ``ranges``, prefer non-constant ones and pick a random threshold for each."""
    if ranges is None:
        positions = frontier.attempt[:, None] * rules.features_per_split + np.arange(
            rules.features_per_split
        )
        features = np.take_along_axis(
            _argsort_rows(generate_random_streams(frontier.seed, 2, rules.width)),
            positions % rules.width,
            axis=1,
        )
        return SplitCandidates(
            features.astype(np.intp), np.zeros((len(features), 0)), min_leaf
        )
    features, random_bits = (
        values.T
        for values in sample_features(rules, frontier.seed, ranges[0] + ranges[1] <= 0)
    )
    low, high = (
        np.take_along_axis(bound, features, axis=1) for bound in (-ranges[0], ranges[1])
    )
    return SplitCandidates(
        features, random_thresholds(random_bits, low, high), min_leaf
    )


def sample_features(
    rules: SplitConfig, seeds: np.ndarray, is_constant: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled features (constant ones last) and random bits for their thresholds, with one column per node."""
    random_bits = generate_random_streams(seeds, 2, rules.width)
    order = _argsort_rows(
        (random_bits >> 1) | is_constant.astype(np.uint64, order="C") << 63
    )
    features = order[:, : rules.features_per_split].T.astype(np.intp, order="C")
    return features, random_bits.take(
        features + np.arange(0, random_bits.size, rules.width)
    )


def random_thresholds(
    random_bits: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    thresholds = low + (splitmix64(random_bits) >> 11) / 2.0**53 * (high - low)
    return np.where(thresholds < high, thresholds, low)


def build_histograms(
    rules: SplitConfig,
    candidates: SplitCandidates,
    examples: Examples,
    entries: NodeEntries,
) -> list[KeyedSums]:
    """Build a histogram of sample and row counts per candidate feature, keyed by bit-packed (node, bin, class)."""
    labels = examples.labels.take(entries.row).astype(np.intp)
    nodes = np.arange(len(candidates.features))
    weights = entries.draws + float(1 << _DRAW_SUM_BITS)
    histograms = []
    for slot, features in enumerate(candidates.features.T):
        if rules.bins is None:
            bins = get_feature_values(
                features, examples.columns, entries
            ) > candidates.thresholds[:, slot].take(entries.at)
            num_bins = np.full(len(nodes), 2)
        else:
            bins = get_feature_values(features, examples.codes, entries)
            num_bins = np.diff(rules.bins.starts)[features]
        # While counting, allocate each node only as many bins as its feature has.
        bin_offsets = np.cumsum(num_bins) - num_bins
        keys = bin_offsets.take(entries.at)
        keys += bins
        keys <<= rules.label_bits
        keys |= labels
        keys, sums = _count_by_key(
            keys, entries.draws, weights, int(num_bins.sum()) << rules.label_bits
        )
        keys_per_node = run_lengths(
            np.searchsorted(keys, bin_offsets << rules.label_bits), len(keys)
        )
        key_offsets = ((nodes << rules.bin_bits) - bin_offsets) << rules.label_bits
        histograms.append(KeyedSums(keys + key_offsets.repeat(keys_per_node), sums))
    return histograms


def select_node_histograms(
    rules: SplitConfig, histogram: KeyedSums, node_slice: slice
) -> PackedTally:
    """Extract and pack the histogram cells for a slice of nodes, renumbering the nodes from 0."""
    key_bounds = np.array([node_slice.start, node_slice.stop]) << (
        rules.bin_bits + rules.label_bits
    )
    start, stop = np.searchsorted(histogram.keys, key_bounds)
    return PackedTally.of(
        KeyedSums(
            histogram.keys[start:stop] - key_bounds[0], histogram.sums[:, start:stop]
        )
    )


def search(
    rules: SplitConfig, candidates: SplitCandidates, histograms: list[KeyedSums]
) -> CutSearch:
    """Find each node's lowest-impurity valid split between bins, and the bins that could contain a better one."""
    impurity = partial(
        _impurity_of_sums, class_weights=rules.class_weights, criterion=rules.criterion
    )
    num_stats = len(rules.class_weights) + 1
    nodes = np.arange(len(candidates.features))
    split_search = CutSearch(impurity, candidates.min_leaf, num_stats)
    for features, histogram in zip(candidates.features.T, histograms):
        # One column per non-empty (node, bin) pair, holding its class counts followed by its row count.
        node_bin_keys = histogram.keys >> rules.label_bits
        starts = run_starts(node_bin_keys)
        column_idx = np.arange(len(starts)).repeat(
            run_lengths(starts, len(node_bin_keys))
        )
        bin_stats = np.zeros((num_stats, len(starts)))
        bin_stats[_low_bits(histogram.keys, rules.label_bits), column_idx] = (
            histogram.sums[0]
        )
        bin_stats[-1] = np.bincount(column_idx, histogram.sums[1])
        node_bin_keys = node_bin_keys.take(starts)
        node_idx = node_bin_keys >> rules.bin_bits
        bin_idx = _low_bits(node_bin_keys, rules.bin_bits)
        if rules.bins is not None:
            bin_idx = bin_idx + rules.bins.starts[features].take(node_idx)
        split_search.consider(
            Spans.whole(nodes, features, num_stats),
            node_idx,
            bin_idx,
            rules.bins or _BINARY_BINS,
            bin_stats,
        )
    if rules.bins is None:
        slot = (candidates.features == split_search.cuts.feature[:, None]).argmax(
            axis=1
        )
        split_search.cuts.threshold[:] = candidates.thresholds[nodes, slot]
    return split_search


def statistics_of(
    rules: SplitConfig, examples: Examples, entries: NodeEntries, chosen: np.ndarray
) -> np.ndarray:
    """Return the class counts followed by the row count for each entry in ``chosen``."""
    one_hot_labels = (
        examples.labels[entries.row[chosen]]
        == np.arange(len(rules.class_weights))[:, None]
    )
    return np.vstack([one_hot_labels * entries.draws[chosen], np.ones(len(chosen))])


def apply_splits(
    rules: SplitConfig, nodes: Nodes, frontier: Frontier, best_splits: BestSplits
) -> tuple[Nodes, Frontier, np.ndarray]:
    """Apply the splits and return the nodes, the new frontier, and each (node, side)'s position in it (or -1)."""
    totals = best_splits.left + best_splits.right
    nodes.counts[frontier.node], nodes.rows[frontier.node] = (
        totals[:, :-1],
        totals[:, -1],
    )
    is_splittable = _can_split(rules, take(nodes, frontier.node))
    split_idx = np.flatnonzero(is_splittable & (best_splits.feature != LEAF))
    parents = frontier.node[split_idx]
    first_child = len(nodes.tree)
    nodes.feature[parents], nodes.threshold[parents] = (
        best_splits.feature[split_idx],
        best_splits.threshold[split_idx],
    )
    nodes.left[parents] = first_child + 2 * np.arange(len(split_idx))

    child_totals = np.hstack(
        [best_splits.left[split_idx], best_splits.right[split_idx]]
    ).reshape(-1, best_splits.left.shape[1])
    children = Nodes.leaves(
        nodes.tree[parents].repeat(2), nodes.depth[parents].repeat(2) + 1, child_totals
    )
    open_idx = np.flatnonzero(_can_split(rules, children))
    child_frontier = Frontier(
        first_child + open_idx,
        generate_random_streams(frontier.seed[split_idx], 0, 2).ravel()[open_idx],
        np.zeros_like(open_idx),
    )
    # Features sampled without known ranges may all be constant, so retry such nodes with their untried features.
    has_untried_features = (rules.bins is not None) & (
        (frontier.attempt + 1) * rules.features_per_split < rules.width
    )
    retry_idx = np.flatnonzero(
        is_splittable & (best_splits.feature == LEAF) & has_untried_features
    )
    retry_frontier = take(frontier._replace(attempt=frontier.attempt + 1), retry_idx)

    next_positions = np.full((len(frontier.node), 2), -1)
    next_positions[split_idx[open_idx // 2], open_idx % 2] = np.arange(len(open_idx))
    next_positions[retry_idx] = len(open_idx) + np.arange(len(retry_idx))[:, None]
    return (
        concat([nodes, children]),
        concat([child_frontier, retry_frontier]),
        next_positions,
    )


def route_entries(
    examples: Examples,
    entries: NodeEntries,
    best_splits: BestSplits,
    next_positions: np.ndarray,
) -> NodeEntries:
    """Route the entries to the new frontier, dropping those that have reached a leaf."""
    goes_right = get_feature_values(
        best_splits.feature, examples.columns, entries
    ) > best_splits.threshold.take(entries.at)
    node_idx = next_positions.take(2 * entries.at + goes_right)
    return take(entries._replace(at=node_idx), np.flatnonzero(node_idx >= 0))


def weighted_impurity(
    counts: np.ndarray, class_weights: np.ndarray, criterion: str
) -> np.ndarray:
    """Return the Gini impurity or entropy multiplied by the total weight, for each column of class counts."""
    total_weight = np.maximum(class_weights @ counts, 1e-300)
    if criterion == "gini":
        return (
            total_weight - np.square(class_weights) @ np.square(counts) / total_weight
        )
    weighted = counts * class_weights[:, None]
    return total_weight * np.log(total_weight) - (
        weighted * np.log(np.maximum(weighted, 1e-300))
    ).sum(axis=0)


def _impurity_of_sums(
    sums: np.ndarray, class_weights: np.ndarray, criterion: str
) -> np.ndarray:
    return weighted_impurity(sums[:-1], class_weights, criterion)


def get_feature_values(
    features: np.ndarray, columns: np.ndarray, entries: NodeEntries
) -> np.ndarray:
    """Return each entry's value for the feature assigned to its node."""
    return columns.take((features * columns.shape[1]).take(entries.at) + entries.row)


def _argsort_rows(random_bits: np.ndarray) -> np.ndarray:
    """Argsort each row. Sorting high bits packed with the index is faster; rare ties fall back to ``argsort``."""
    width = random_bits.shape[1]
    index_bits = (width - 1).bit_length()
    keys = (random_bits >> (32 + index_bits)).astype(
        np.uint32
    ) << index_bits | np.arange(width, dtype=np.uint32)
    keys.sort(axis=1)
    order = _low_bits(keys, index_bits)
    high_bits = keys.ravel() >> index_bits
    if len(ties := np.flatnonzero(high_bits[1:] == high_bits[:-1])):
        tied_rows = np.unique(ties // width)
        order[tied_rows] = random_bits[tied_rows].argsort(axis=1)
    return order


def _can_split(rules: SplitConfig, nodes: Nodes) -> np.ndarray:
    limits = take(rules.trees, nodes.tree)
    has_enough_rows = nodes.rows >= np.maximum(limits.min_split, 2 * limits.min_leaf)
    return (
        has_enough_rows
        & (nodes.depth < limits.max_depth)
        & (np.count_nonzero(nodes.counts, axis=1) > 1)
    )


def _count_by_key(
    keys: np.ndarray, draws: np.ndarray, weights: np.ndarray, num_cells: int
) -> KeyedSums:
    """Count samples and rows by key, using a dense array for a small key space and sorting for a sparse one."""
    if num_cells <= 6 * len(keys):
        sums = np.bincount(keys, weights)
        present_keys = np.flatnonzero(sums > 0)
        sums = sums.take(present_keys).astype(np.intp)
        return KeyedSums(
            present_keys,
            np.stack([_low_bits(sums, _DRAW_SUM_BITS), sums >> _DRAW_SUM_BITS]),
        )
    packed = ((keys << DRAW_BITS) | draws).astype(
        np.int32 if (num_cells << DRAW_BITS) < 2**31 else np.int64
    )
    packed.sort()
    keys = packed >> DRAW_BITS
    starts = run_starts(keys)
    row_counts = run_lengths(starts, len(keys))
    sample_counts = np.diff(
        np.cumsum(_low_bits(packed, DRAW_BITS))[starts + row_counts - 1], prepend=0
    )
    return KeyedSums(keys.take(starts), np.stack([sample_counts, row_counts]))


def _low_bits(values: np.ndarray, bits: int) -> np.ndarray:
    return values & ((1 << bits) - 1)
