"""Train many trees on distributed data, following PLANET (Panda et al., 2009).

Nodes are split one level at a time. Each pass builds histograms for every block, shuffles them by
node and collects only the best splits, so no rows are shuffled. Depth-limited trees are grown this
way until their open nodes hold fewer rows in total than the input table.

A tree allowed to exceed ``TALLIED_DEPTH`` grows with the data and cannot fit in one process. Once
one of its nodes is small enough, that node's rows are shuffled to a task that builds and stores the
subtree. The remaining open nodes of depth-limited trees are handled the same way. A node of
identical rows never shrinks and simply becomes a leaf.
"""

import math
from collections.abc import Container, Iterable, Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.errors import SizeLimitError
from tabwright.learners import splits, subtrees, twins
from tabwright.learners.base import Examples
from tabwright.learners.binning import find_bins
from tabwright.learners.blocks import Blocks, merge_elementwise
from tabwright.learners.cuts import BestSplits, CutSearch, Slices
from tabwright.learners.nodes import (
    CROWN,
    ENTRIES_PER_BATCH,
    TREE_CHUNK_SCHEMA,
    Nodes,
    TreeChunk,
    distinct_batch_rows,
    row_tree_pairs,
)
from tabwright.learners.records import RecordFormat
from tabwright.learners.settling import settled_cuts
from tabwright.learners.splits import NodeEntries, Frontier, PackedTally, SplitConfig
from tabwright.operators.routing import Router
from tabwright.runtime import bounds
from tabwright.runtime.arrays import (
    concat,
    splitmix64,
    run_starts,
    slices_by_weight,
    take,
)
from tabwright.runtime.storage import materialise

# Beyond this depth, a tree's histograms are larger in total than its rows and much slower to process.
TALLIED_DEPTH = 12

# Maximum rows a task holds while building subtrees. A single subtree gets at most a quarter of them.
BATCH_ROWS = 1_000_000
_BATCH_BYTES = 256 << 20
# Maximum bytes of row data shuffled to subtree tasks in one wave, per core.
WAVE_BYTES = 4 << 30
# In a forest without bins, features with up to this many distinct values are still encoded for the shuffle.
_MAX_CODED_VALUES = 4_096

# Histogram cell limits per task: for one pass (further trees are deferred), and for one merge.
PASS_CELLS = 1 << 24
SHARD_CELLS = 1 << 19
# Approximate limit on the (row, tree) pairs aggregated into histograms at once.
_ENTRIES_PER_CHUNK = 1 << 18

# The top levels of even a single tree must fit in one process. This allows for about a trillion rows.
MAX_TOP_TREE_NODES = 20_000_000
_ROUTER_BYTES = 8 * len(Router._fields)

# Lookup table from 16 random bits to a row's bootstrap sample count: Poisson with mean 1.
_POISSON_DRAWS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def grow_forest(blocks: Blocks, rules: SplitConfig, row_count: int) -> DataFrame:
    """Train all trees in ``rules`` and return them as a DataFrame of tree chunks."""
    # A batch may exceed the limit by its last subtree, but still holds at most half of the rows.
    batch_rows = max(
        1, min(BATCH_ROWS, _BATCH_BYTES // (8 * rules.width), row_count // 4)
    )
    subtree_rows = max(1, min(BATCH_ROWS // 4, batch_rows))
    # Size each tree group (grove) so that its top trees stay within the broadcast limit.
    max_depth = rules.trees.max_depth
    shallow_tree_sizes = np.minimum(
        2 << np.minimum(max_depth, TALLIED_DEPTH), 2 * row_count // rules.trees.min_leaf
    )
    top_tree_sizes = np.where(
        max_depth <= TALLIED_DEPTH, shallow_tree_sizes, 8 * row_count // subtree_rows
    )
    chunk_dfs, trees = [], np.arange(len(max_depth))
    for grove, tree_slice in enumerate(
        slices_by_weight(top_tree_sizes * _ROUTER_BYTES, max(1, bounds.BROADCAST_BYTES))
    ):
        crown, subtree_frontier = _grow_top_trees(
            blocks, rules, trees[tree_slice], row_count, subtree_rows
        )
        chunk_dfs += _grow_subtrees(
            blocks, rules, grove, crown, subtree_frontier, batch_rows
        )
    return reduce(DataFrame.union, chunk_dfs)


def bytes_per_node(classes: int) -> int:
    """Return the in-memory size of one node in bytes."""
    return 8 * (len(Nodes._fields) - 1 + classes)


def _grow_top_trees(
    blocks: Blocks,
    rules: SplitConfig,
    trees: np.ndarray,
    row_count: int,
    subtree_rows: int,
) -> tuple[Nodes, Frontier]:
    """Grow the top trees in passes over all blocks, and return them with the open nodes left for subtree tasks."""
    # Assume that each root holds all rows until the first pass has counted them.
    crown = Nodes.leaves(
        trees,
        np.zeros_like(trees),
        np.full((len(trees), len(rules.class_weights) + 1), row_count),
    )
    frontier = Frontier(
        np.arange(len(trees)), rules.trees.seed[trees], np.zeros_like(trees)
    )
    subtree_frontier = []
    while len(frontier.node):
        frontier = _sort_by_tree(crown, frontier)
        num_nodes = _nodes_in_pass(
            rules, take(crown, frontier.node), frontier, blocks.partitions
        )
        active = take(frontier, slice(num_nodes))
        deferred = take(frontier, slice(num_nodes, None))
        representatives, inverse = np.unique(
            twins.leaders(twins.leading_nodes(rules.trees, crown), active),
            return_inverse=True,
        )
        best_splits = take(
            _find_cuts(blocks, rules, crown, take(active, representatives), row_count),
            inverse,
        )
        resolved, diverged = twins.served_and_parted(
            best_splits, rules.trees.min_leaf[crown.tree[active.node]]
        )
        crown, opened, _ = splits.apply_splits(
            rules, crown, take(active, resolved), take(best_splits, resolved)
        )
        if len(crown.tree) > MAX_TOP_TREE_NODES:
            raise SizeLimitError(
                f"The top of the trees has over {MAX_TOP_TREE_NODES} nodes: limit their depth."
            )
        frontier = concat([deferred, take(active, diverged), opened])
        rows = crown.rows[frontier.node]
        is_deep = rules.trees.max_depth[crown.tree[frontier.node]] > TALLIED_DEPTH
        is_subtree_root = (rows <= subtree_rows) & (
            is_deep | (rows[~is_deep].sum() < row_count)
        )
        subtree_frontier.append(take(frontier, np.flatnonzero(is_subtree_root)))
        frontier = take(frontier, np.flatnonzero(~is_subtree_root))
    subtree_frontier = concat(subtree_frontier)
    roots = take(crown, subtree_frontier.node)
    representatives = twins.leaders(
        twins.leading_nodes(rules.trees, crown), subtree_frontier
    )
    return crown, take(
        subtree_frontier,
        np.lexsort(
            (
                representatives,
                roots.rows,
                subtree_frontier.seed,
                rules.trees.seed[roots.tree],
            )
        ),
    )


def _nodes_in_pass(
    rules: SplitConfig, open_nodes: Nodes, frontier: Frontier, num_tasks: int
) -> int:
    """Return how many open nodes fit in the next pass, taking all of a tree's open nodes or none.

    Histograms are partitioned across tasks, but every task receives all the bins that need refinement.
    """
    tree_starts = run_starts(open_nodes.tree)
    cells = _estimate_histogram_cells(rules, open_nodes.rows)
    if _has_approximate_bins(rules):
        # Only a bin with multiple values can need refinement. That requires two rows and counts as two cells.
        multi_value_bins = np.add.reduceat(
            rules.bins.low < rules.bins.high, rules.bins.starts[:-1], dtype=int
        )
        features = splits.propose(
            rules, rules.trees.min_leaf[open_nodes.tree], frontier, None
        ).features
        cells = np.maximum(
            cells,
            num_tasks
            * np.minimum(open_nodes.rows[:, None], 2 * multi_value_bins[features]).sum(
                axis=1
            ),
        )
    tree_slices = slices_by_weight(
        np.add.reduceat(cells, tree_starts), PASS_CELLS * num_tasks
    )
    return int(np.append(tree_starts, len(open_nodes.tree))[tree_slices[0].stop])


def _has_approximate_bins(rules: SplitConfig) -> bool:
    return rules.bins is not None and not rules.bins.is_exact


def _has_exact_bins(rules: SplitConfig) -> bool:
    return rules.bins is not None and rules.bins.is_exact


def _rescale_router(rules: SplitConfig, router: Router) -> Router:
    """Return the router with its thresholds converted to the scale of the blocks' ``columns``."""
    if not _has_exact_bins(rules):
        return router
    return router._replace(
        threshold=rules.bins.last_below(router.feature, router.threshold)
    )


def _find_cuts(
    blocks: Blocks, rules: SplitConfig, crown: Nodes, frontier: Frontier, row_count: int
) -> BestSplits:
    """Find the best split for each frontier node with one histogram pass.

    Random thresholds need an earlier pass for feature ranges. Approximate bins may need later refinement passes.
    """
    trees = crown.tree[frontier.node]
    first_tree = crown.tree[0]
    sc = blocks.frame.sparkSession.sparkContext
    router = _rescale_router(rules, crown.router.towards(frontier.node))
    broadcast_state = sc.broadcast(
        (rules, router, _node_positions(len(crown.tree), frontier.node))
    )
    # Build histograms for the nodes of a few trees at a time, then partition them into shards.
    cells = _estimate_histogram_cells(rules, crown.rows[frontier.node])
    tree_starts = np.append(run_starts(trees), len(trees))
    shard_cells = min(SHARD_CELLS, cells.sum() // blocks.partitions + 1)
    min_cells_per_tree = (
        shard_cells * (row_count // blocks.stretches) // _ENTRIES_PER_CHUNK
    )
    tree_slices = slices_by_weight(
        np.add.reduceat(cells, tree_starts[:-1]).clip(min_cells_per_tree), shard_cells
    )
    node_groups, shards = [], []
    for tree_slice in tree_slices:
        group, first_shard = slice(
            tree_starts[tree_slice.start], tree_starts[tree_slice.stop]
        ), len(shards)
        shards += [
            (group, shard) for shard in slices_by_weight(cells[group], 2 * shard_cells)
        ]
        node_groups.append(
            (group, trees[tree_starts[tree_slice]], range(first_shard, len(shards)))
        )

    def iter_group_entries(
        block: Examples, requested_shards: Container[int] = range(len(shards))
    ) -> Iterator[tuple[slice, NodeEntries, dict]]:
        """Yield each node group that has requested shards, with its entries and those shards' slices within it."""
        for group, group_trees, shard_ids in node_groups:
            if group_shards := {
                shard_id: shards[shard_id][1]
                for shard_id in shard_ids
                if shard_id in requested_shards
            }:
                entries = concat(
                    list(
                        _iter_node_entries(
                            *broadcast_state.value, first_tree, group_trees, block
                        )
                    )
                )
                yield group, entries._replace(at=entries.at - group.start), group_shards

    def compute_ranges(
        block_group: Iterable[Examples], _: dict
    ) -> Iterator[tuple[int, np.ndarray]]:
        block = Examples.joined(block_group)
        feature_ranges = splits.FeatureRanges(block.columns)
        for group, entries, group_shards in iter_group_entries(block):
            ranges = feature_ranges.of(entries, group.stop - group.start)
            yield from (
                (shard_id, ranges[:, shard]) for shard_id, shard in group_shards.items()
            )

    min_leaf = rules.trees.min_leaf[trees]
    if rules.bins is None:

        def sample_candidates(
            shard_id: int, ranges: np.ndarray
        ) -> splits.SplitCandidates:
            group, shard = shards[shard_id]
            return splits.propose(
                broadcast_state.value[0],
                min_leaf[group][shard],
                take(take(frontier, group), shard),
                ranges,
            )

        merge_ranges = partial(reduce, np.maximum)
        candidates = concat(
            blocks.finish_by_shard(
                blocks.stream(compute_ranges, merge_ranges),
                merge_ranges,
                sample_candidates,
            )
        )
    else:
        candidates = splits.propose(rules, min_leaf, frontier, None)

    def compute_histograms(
        block_group: Iterable[Examples], _: dict
    ) -> Iterator[tuple[int, list[PackedTally]]]:
        rules = broadcast_state.value[0]
        block = Examples.joined(block_group)
        for group, entries, group_shards in iter_group_entries(block):
            histograms = splits.build_histograms(
                rules, take(candidates, group), block, entries
            )
            for shard_id, shard in group_shards.items():
                yield shard_id, [
                    splits.select_node_histograms(rules, histogram, shard)
                    for histogram in histograms
                ]

    def search_shard(shard_id: int, merged: list[PackedTally]) -> CutSearch:
        group, shard = shards[shard_id]
        return splits.search(
            broadcast_state.value[0],
            take(take(candidates, group), shard),
            [histogram.unpacked() for histogram in merged],
        )

    def compute_slices(
        block_group: Iterable[Examples], slicers: dict[int, partial]
    ) -> Iterator[tuple[int, Slices]]:
        rules = broadcast_state.value[0]
        block = Examples.joined(block_group)
        for _, entries, group_shards in iter_group_entries(block, slicers):
            get_statistics = partial(splits.statistics_of, rules, block, entries)
            for shard_id, shard in group_shards.items():
                yield shard_id, slicers[shard_id](
                    block.columns, entries.row, entries.at - shard.start, get_statistics
                )

    merge_histograms = merge_elementwise(PackedTally.merged)
    partial_histograms = blocks.stream(compute_histograms, merge_histograms)
    if _has_approximate_bins(rules):
        best_splits = settled_cuts(
            blocks, partial_histograms, merge_histograms, search_shard, compute_slices
        )
    else:
        best_splits = concat(
            blocks.finish_by_shard(
                partial_histograms,
                merge_histograms,
                lambda shard_id, merged: search_shard(shard_id, merged).cuts,
            )
        )
    broadcast_state.destroy()
    return best_splits


def _grow_subtrees(
    blocks: Blocks,
    rules: SplitConfig,
    grove: int,
    crown: Nodes,
    frontier: Frontier,
    batch_rows: int,
) -> list[DataFrame]:
    """Shuffle the frontier nodes' rows into bounded batches, one wave at a time, and build their subtrees."""
    spark = blocks.frame.sparkSession
    roots = take(crown, frontier.node)
    # Trees that differ only in minimum leaf size usually share their top nodes. Shuffle the rows of duplicates once.
    is_duplicate = np.zeros(len(frontier.node), dtype=bool)
    is_duplicate[:-1] = (frontier.seed[:-1] == frontier.seed[1:]) & (
        roots.counts[:-1] == roots.counts[1:]
    ).all(axis=1)
    batches = slices_by_weight(np.where(is_duplicate, 0, roots.rows), batch_rows)
    for batch_id, batch_slice in enumerate(batches):
        crown.left[frontier.node[batch_slice]] = batch_id
    top_chunk = TreeChunk(grove, CROWN, np.flatnonzero(crown.depth == 0), crown)
    chunk_dfs = [
        materialise(
            bounds.local_table(
                spark, [list(top_chunk.as_row().values())], TREE_CHUNK_SCHEMA
            )
        )
    ]
    if not batches:
        return chunk_dfs

    representatives = twins.leaders(twins.leading_nodes(rules.trees, crown), frontier)
    broadcast_state = spark.sparkContext.broadcast(
        (
            _rescale_router(rules, crown.router),
            roots,
            frontier,
            representatives,
            batches,
        )
    )
    first_tree = crown.tree[0]
    record_format = RecordFormat(rules.bins or find_bins(blocks, _MAX_CODED_VALUES))

    def pack_rows_by_batch(wave: slice, block: Examples) -> Iterator[pa.RecordBatch]:
        router, roots, frontier, representatives, _ = broadcast_state.value
        records = record_format.packed(block)
        positions = _node_positions(len(router.left), frontier.node[wave])
        entry_chunks = _iter_node_entries(
            rules,
            router,
            positions,
            first_tree,
            roots.tree[representatives[wave]],
            block,
        )
        batch_row_pairs = (
            (router.left[frontier.node[wave][entries.at]], entries.row)
            for entries in entry_chunks
        )
        for batch_ids, row_idx in distinct_batch_rows(
            len(block.labels), batch_row_pairs
        ):
            starts = run_starts(batch_ids)
            packed = [
                records.take(indices).tobytes()
                for indices in np.split(row_idx, starts[1:])
            ]
            yield pa.record_batch(
                {"batch": batch_ids[starts].astype(np.int32), "records": packed}
            )

    def build_batch_subtrees(key: tuple, table: pa.Table) -> pa.Table:
        router, roots, frontier, representatives, batches = broadcast_state.value
        batch_id = key[0].as_py()
        batch_slice = batches[batch_id]
        roots = take(roots, batch_slice)
        frontier = take(frontier, batch_slice)
        representatives = representatives[batch_slice] - batch_slice.start
        examples, bins = record_format.unpacked(
            b"".join(table["records"].to_pylist()), with_codes=rules.bins is not None
        )
        routing_examples = (
            examples._replace(columns=examples.codes)
            if _has_exact_bins(rules)
            else examples
        )
        batch_rules = replace(rules, bins=bins)
        chunk_rows = []
        feature_ranges = (
            splits.FeatureRanges(examples.columns) if rules.bins is None else None
        )
        # Duplicate nodes are adjacent. Weighting only the last one keeps them in the same slice.
        is_last = np.append(representatives[:-1] != representatives[1:], True)
        for root_slice in slices_by_weight(roots.rows * is_last, ENTRIES_PER_BATCH):
            representative_idx = representatives[root_slice]
            relative_idx = representatives[root_slice] - root_slice.start
            positions = np.full(len(router.left), -1)
            positions[frontier.node[representative_idx]] = relative_idx
            entries = concat(
                list(
                    _iter_node_entries(
                        rules,
                        router,
                        positions,
                        first_tree,
                        roots.tree[representative_idx],
                        routing_examples,
                    )
                )
            )
            subtree_args = (
                take(roots, root_slice),
                take(frontier, root_slice),
                examples,
                entries,
            )
            nodes = subtrees.finished(
                batch_rules, *subtree_args, feature_ranges, relative_idx
            )
            chunk_rows.append(
                TreeChunk(grove, batch_id, frontier.node[root_slice], nodes).as_row()
            )
        return pa.Table.from_pylist(chunk_rows)

    batches_per_wave = math.ceil(
        WAVE_BYTES
        * spark.sparkContext.defaultParallelism
        / (batch_rows * record_format.record.itemsize)
    )
    for start in range(0, len(batches), batches_per_wave):
        wave = slice(
            batches[start].start, batches[start : start + batches_per_wave][-1].stop
        )
        num_tasks = bounds.task_count(
            spark, int(roots.rows[np.unique(representatives[wave])].sum()), BATCH_ROWS
        )
        records_df = blocks.flat_map(
            partial(pack_rows_by_batch, wave), "batch int, records binary"
        )
        by_batch = records_df.repartitionById(num_tasks, "batch").groupBy("batch")
        chunk_dfs.append(
            materialise(by_batch.applyInArrow(build_batch_subtrees, TREE_CHUNK_SCHEMA))
        )
    return chunk_dfs


def _iter_node_entries(
    rules: SplitConfig,
    router: Router,
    positions: np.ndarray,
    first_tree: int,
    trees: np.ndarray,
    examples: Examples,
) -> Iterator[NodeEntries]:
    """Route rows through the top levels of ``trees`` and yield those that reach a node mapped in ``positions``.

    Bootstrap counts and paths are recomputed on every call, so no state is stored per (row, tree) pair.
    """
    for row_idx, tree_batch in row_tree_pairs(len(examples.labels), np.unique(trees)):
        start_nodes = router.head_start(examples.columns, tree_batch - first_tree)
        draws = np.ones(len(row_idx), dtype=np.uint8)
        if rules.bootstrap:
            random_bits = splitmix64(
                examples.seeds ^ rules.trees.seed[tree_batch, None]
            ).ravel()
            draws = _POISSON_DRAWS.take((random_bits >> 48).view(np.int64))
            in_bag = np.flatnonzero(draws > 0)
            row_idx = row_idx.take(in_bag)
            start_nodes = start_nodes.take(in_bag)
            draws = draws.take(in_bag)
        node_idx = positions.take(
            router.descend(examples.columns, row_idx, start_nodes)
        )
        yield take(NodeEntries(row_idx, node_idx, draws), np.flatnonzero(node_idx >= 0))


def _node_positions(size: int, nodes: np.ndarray) -> np.ndarray:
    """Map each of ``size`` node IDs to its position in ``nodes``, or -1 if absent."""
    positions = np.full(size, -1)
    positions[nodes] = np.arange(len(nodes))
    return positions


def _estimate_histogram_cells(rules: SplitConfig, rows: np.ndarray) -> np.ndarray:
    """Return an upper bound on each node's histogram cells given its row count, including its per-feature arrays."""
    return (
        rules.features_per_split
        * np.minimum(rows, 1 << (rules.bin_bits + rules.label_bits))
        + rules.width
    )


def _sort_by_tree(nodes: Nodes, frontier: Frontier) -> Frontier:
    return take(frontier, np.argsort(nodes.tree[frontier.node], kind="stable"))
