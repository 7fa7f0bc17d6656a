"""Find each node's best split over all feature values using branch-and-bound histogram refinement.

Rows are first aggregated into bins, and the splits between bins are scored. For a split inside a bin,
the impurity of the two sides without that bin's rows is a lower bound. If this bound beats the best
split so far by more than ``TOLERANCE``, the bin becomes a *candidate* for refinement: another pass
subdivides it into slices, and this repeats until no candidates remain. The selected split is
therefore within ``TOLERANCE`` of the minimum impurity over all splits.

Arrays of sums have one row per statistic. The last statistic is the row count.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from tabwright.learners.binning import Bins
from tabwright.operators.routing import LEAF
from tabwright.runtime.arrays import concat, run_lengths, run_starts, take

TOLERANCE = 0.0005
# Maximum number of slices aggregated per pass. Remaining candidates are deferred to the next pass.
MAX_SLICES_PER_PASS = 1 << 20

_SLICE_BITS = 6
# Impurities this close, relative to the node's sums, differ only by rounding; ties go to the first split.
TIE_TOLERANCE = 1e-11

# Returns the weighted impurity of each column of sums. Merging two sets of rows never decreases it.
ImpurityFn = Callable[[np.ndarray], np.ndarray]


class BestSplits(NamedTuple):
    """Each node's best split (feature ``LEAF`` if it has none), with the sums and impurity of its two sides."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    impurity: np.ndarray


class Spans(NamedTuple):
    """Feature value ranges within nodes, with the sums of the node's rows ``below`` and ``above`` each range."""

    node: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    below: np.ndarray
    above: np.ndarray

    @staticmethod
    def whole(node: np.ndarray, feature: np.ndarray, statistics: int) -> "Spans":
        infinity = np.full(len(node), np.inf)
        zero_sums = np.zeros((len(node), statistics))
        return Spans(node, feature, -infinity, infinity, zero_sums, zero_sums)


class Slices(NamedTuple):
    """Sorted non-empty subranges of spans, each with a key prefixed by its span index, min and max values, and sums."""

    keys: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @staticmethod
    def merged(parts: Sequence["Slices"]) -> "Slices":
        keys, low, high, sums = (
            np.concatenate(values, axis=-1) for values in zip(*parts)
        )
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        reductions = zip((np.minimum, np.maximum, np.add), (low, high, sums))
        return Slices(
            keys[order[starts]],
            *(op.reduceat(arr[..., order], starts, axis=-1) for op, arr in reductions)
        )


class CutSearch:
    """Tracks each node's best split so far (``cuts``) and the candidate ranges left to refine (``doubts``)."""

    def __init__(self, impurity: ImpurityFn, min_leaf: np.ndarray, statistics: int):
        self.impurity, self.min_leaf = impurity, min_leaf
        num_nodes = len(min_leaf)
        empty = np.empty(0, dtype=np.intp)
        child_sums = np.zeros((2, num_nodes, statistics))
        self.cuts = BestSplits(
            np.full(num_nodes, LEAF),
            np.zeros(num_nodes),
            *child_sums,
            np.full(num_nodes, np.inf)
        )
        self.doubts = Spans.whole(empty, empty, statistics)

    @staticmethod
    def of_histogram(
        impurity: ImpurityFn, histogram: np.ndarray, bins: Bins
    ) -> "CutSearch":
        """Initialise a search from a histogram of shape (statistic, node, bin) covering all features."""
        (num_stats, num_nodes, _), num_features = histogram.shape, len(bins.starts) - 1
        search = CutSearch(impurity, np.ones(num_nodes), num_stats)
        nonempty_cells = np.flatnonzero(histogram[-1])
        node, bin_ids = np.divmod(nonempty_cells, len(bins.low))
        span_ids = (
            node * num_features
            + np.arange(num_features).repeat(np.diff(bins.starts))[bin_ids]
        )
        spans = Spans.whole(
            *np.divmod(np.arange(num_nodes * num_features), num_features), num_stats
        )
        search.consider(
            spans,
            span_ids,
            bin_ids,
            bins,
            histogram.reshape(num_stats, -1).take(nonempty_cells, axis=1),
        )
        return search

    @property
    def is_settled(self) -> bool:
        return not len(self.doubts.node)

    def slicer(self) -> Callable[..., Slices]:
        """Return a picklable function mapping (feature columns, rows, nodes, statistics) to slices for ``absorb``."""
        return partial(
            _aggregate_slices, *take(self.doubts, slice(self._doubts_in_pass()))[:4]
        )

    def absorb(self, slices: Slices) -> None:
        """Update the search with the output of the ``slicer`` function, merged over all rows."""
        candidates, self.doubts = self.doubts, take(
            self.doubts, slice(self._doubts_in_pass(), None)
        )
        slice_bins = Bins(slices.low, slices.high, np.array([0, len(slices.keys)]))
        self.consider(
            candidates,
            slices.keys >> _SLICE_BITS,
            np.arange(len(slices.keys)),
            slice_bins,
            slices.sums,
        )

    def consider(
        self,
        spans: Spans,
        span_ids: np.ndarray,
        bin_ids: np.ndarray,
        bins: Bins,
        sums: np.ndarray,
    ) -> None:
        """Score a split after each column of ``sums``, then update the best splits and the candidates.

        Column ``i`` aggregates the rows of span ``span_ids[i]`` that fall in bin ``bin_ids[i]``.
        """
        if not len(span_ids):
            return
        span_starts = run_starts(span_ids)
        lengths = run_lengths(span_starts, len(span_ids))
        unique_span_ids = span_ids.take(span_starts)
        left = np.cumsum(sums, axis=1)
        end_sums = left.take(span_starts + lengths - 1, axis=1)
        right = (end_sums + spans.above[unique_span_ids].T).repeat(
            lengths, axis=1
        ) - left
        left -= (
            np.pad(end_sums[:, :-1], [(0, 0), (1, 0)]) - spans.below[unique_span_ids].T
        ).repeat(lengths, axis=1)

        node = spans.node.take(span_ids)
        right_impurity = self.impurity(right)
        valid = np.minimum(left[-1], right[-1]) >= self.min_leaf.take(node)
        # The split after a span's last bin was already scored when the span was created.
        valid[span_starts + lengths - 1] = False
        impurity = np.where(valid, self.impurity(left) + right_impurity, np.inf)

        node_starts = run_starts(node)
        tie_margin = TIE_TOLERANCE * np.abs(
            left[:, node_starts] + right[:, node_starts]
        ).sum(axis=0)
        min_impurity = np.minimum.reduceat(impurity, node_starts)
        ties = np.flatnonzero(
            impurity
            <= (min_impurity + tie_margin).repeat(run_lengths(node_starts, len(node)))
        )
        prev_impurity = self.cuts.impurity[node[node_starts]]
        best = ties[run_starts(node[ties])][
            (min_impurity < prev_impurity - tie_margin) | np.isinf(prev_impurity)
        ]
        left_max = bins.high[bin_ids[best]]
        right_min = bins.low[bin_ids.take(best + 1, mode="clip")]
        new_splits = BestSplits(
            np.where(valid[best], spans.feature[span_ids[best]], LEAF),
            between(left_max, right_min),
            left.T[best],
            right.T[best],
            impurity[best],
        )
        for values, new_values in zip(self.cuts, new_splits):
            values[node[best]] = new_values

        if not bins.is_exact:
            low, high = bins.low[bin_ids], bins.high[bin_ids]
            idx = np.flatnonzero((low < high) & (sums[-1] > 1))
            candidates = Spans(
                node[idx],
                spans.feature[span_ids[idx]],
                low[idx],
                high[idx],
                (left - sums).T[idx],
                right.T[idx],
            )
            self.doubts = concat([self.doubts, candidates])
        self._dismiss_doubts()

    def _doubts_in_pass(self) -> int:
        """Return how many candidates fit in the next pass. A candidate yields at most one slice per row."""
        node_rows = self.cuts.left[:, -1] + self.cuts.right[:, -1]
        span_rows = (
            node_rows[self.doubts.node]
            - self.doubts.below[:, -1]
            - self.doubts.above[:, -1]
        )
        return int(
            np.searchsorted(
                np.cumsum(span_rows.clip(1, 1 << _SLICE_BITS)),
                MAX_SLICES_PER_PASS,
                "right",
            )
        )

    def _dismiss_doubts(self) -> None:
        """Prune candidates that cannot beat the best split by ``TOLERANCE``, then sort by node, feature and value."""
        if self.is_settled:
            return
        spans, best = self.doubts, self.cuts
        bound = self.impurity(spans.below.T) + self.impurity(spans.above.T)
        tie_margin = TIE_TOLERANCE * np.abs(best.left + best.right).sum(axis=1)
        spans = take(
            spans,
            np.flatnonzero(
                bound * (1 + TOLERANCE) < (best.impurity - tie_margin).take(spans.node)
            ),
        )
        self.doubts = take(spans, np.lexsort((spans.low, spans.feature, spans.node)))


def between(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the thresholds between adjacent values: the midpoint, or ``lower`` if no double lies between them."""
    midpoint = lower / 2 + upper / 2
    return np.where((lower <= midpoint) & (midpoint < upper), midpoint, lower)


def _aggregate_slices(
    nodes: np.ndarray,
    features: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    columns: np.ndarray,
    row: np.ndarray,
    node: np.ndarray,
    statistics_of: Callable[[np.ndarray], np.ndarray],
) -> Slices:
    """Aggregate the (``row``, ``node``) entries in each candidate span into slices of equal width in float ordinals."""
    eligible = np.flatnonzero((node >= 0) & (node <= nodes.max(initial=-1)))
    matched_entries = [eligible[:0]]
    matched_spans = [eligible[:0]]
    eligible_nodes = node.take(eligible)
    for feature in np.unique(features):
        feature_spans = np.flatnonzero(features == feature)
        # A node's candidates lie close to its best split, so a range filter drops most rows before the binary search.
        node_min, node_max = np.full((2, nodes.max() + 1), [[np.inf], [-np.inf]])
        np.minimum.at(node_min, nodes[feature_spans], lows[feature_spans])
        np.maximum.at(node_max, nodes[feature_spans], highs[feature_spans])
        entry_ids = eligible.take(
            np.flatnonzero((node_min <= node_max).take(eligible_nodes))
        )
        values = columns[feature].take(row.take(entry_ids))
        entry_nodes = node.take(entry_ids)
        in_range = np.flatnonzero(
            (node_min.take(entry_nodes) <= values)
            & (values <= node_max.take(entry_nodes))
        )
        # Rank values among the lower edges to encode each (node, value) pair as a single sort key.
        edges = np.unique(lows[feature_spans])
        entry_ids = entry_ids.take(in_range)
        values = values.take(in_range)
        span_keys = nodes[feature_spans] * (len(edges) + 1) + np.searchsorted(
            edges, lows[feature_spans], "right"
        )
        entry_keys = node[entry_ids] * (len(edges) + 1) + np.searchsorted(
            edges, values, "right"
        )
        span_ids = feature_spans[np.searchsorted(span_keys, entry_keys, "right") - 1]
        in_span = (
            (nodes[span_ids] == node[entry_ids])
            & (lows[span_ids] <= values)
            & (values <= highs[span_ids])
        )
        matched_entries.append(entry_ids[in_span])
        matched_spans.append(span_ids[in_span])

    entry_ids = np.concatenate(matched_entries)
    span_ids = np.concatenate(matched_spans)
    values = columns[features[span_ids], row[entry_ids]]
    origin = _float_ordinals(lows[span_ids])
    slice_width = ((_float_ordinals(highs[span_ids]) - origin) >> _SLICE_BITS) + 1
    keys = span_ids << _SLICE_BITS | (
        (_float_ordinals(values) - origin) // slice_width
    ).astype(np.intp)
    return Slices.merged([Slices(keys, values, values, statistics_of(entry_ids))])


def _float_ordinals(values: np.ndarray) -> np.ndarray:
    """Return each value's rank among all doubles. Subdividing these ranks terminates in a few passes at any scale."""
    bits = (values + 0.0).view(np.int64)
    return (bits ^ ((bits >> 63) | np.iinfo(np.int64).min)).view(np.uint64)
