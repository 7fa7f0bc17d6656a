"""Store training rows as a DataFrame of NumPy blocks and run map-reduce passes over them.

Learners scan their rows hundreds of times. Packing a few thousand rows into one binary value
means that Spark rows are converted only once. A pass maps each block to a partial aggregate and
tree-reduces the results, so each task merges only a few, regardless of cluster size. Blocks are
checkpointed before they are cached, so losing an executor requires a reread rather than a restart.
"""

import gc
import itertools
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.runtime.session import limit_batch_bytes, ship_package
from tabwright.runtime.storage import materialise

BLOCK_ROWS = 8_192
STRETCH_BLOCKS = 16
MOST_ROWS_PER_TASK = 4_000_000
FAN_IN = 16
MAX_COLLECT_BYTES = 64 << 20
PARTIAL_SCHEMA = (
    StructType().add("shard", "integer").add("part", "long").add("data", "binary")
)

_TYPICAL_WIDTH = 64
_MAX_SKEW = 1.25
_PARTIALS_PER_TIER = 4
_BLOCK_SCHEMA = "block_id bigint, data binary"

MergeFn = Callable[[list], Any]

# Maps a block to (shard ID, partial aggregate) pairs.
BlockShardFn = Callable[[Any], Iterable[tuple[int, Any]]]

# Like BlockShardFn, but takes a chunk of a partition's blocks and the task's side inputs, keyed by shard.
PartitionShardFn = Callable[[Iterable[Any], dict[int, Any]], Iterable[tuple[int, Any]]]


class Blocks:
    """A cached DataFrame of blocks, backed by a checkpoint. Use as a context manager to unpersist it on exit."""

    def __init__(
        self,
        df: DataFrame,
        partitions: int,
        num_chunks: int = 1,
        tasks_per_shard: int | None = None,
    ):
        self.frame = df.persist()
        self.partitions = partitions
        self.stretches = max(num_chunks, partitions)
        self.tasks_per_shard = tasks_per_shard or partitions

    @staticmethod
    def packed(
        rows: DataFrame,
        row_count: int,
        pack: Callable[[pa.Table], Any],
        min_task_rows: int,
        width: int = 1,
    ) -> "Blocks":
        """Pack rows into blocks. ``min_task_rows`` is the minimum row count that justifies a task's overhead.

        Rows are weighted by ``width`` to keep the byte size of blocks and tasks stable.
        Packing needs no shuffle. The blocks are repartitioned only if a partition would be oversized.
        """
        ship_package(rows.sparkSession)
        # Spark treats a block as one row, so its row-based batch limit would let a task load too many blocks.
        limit_batch_bytes(rows.sparkSession)
        weight = math.ceil(width / _TYPICAL_WIDTH)
        parallelism = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            weight * row_count // min_task_rows,
        )
        partitions = max(
            2, parallelism, math.ceil(weight * row_count / MOST_ROWS_PER_TASK)
        )
        block_rows = max(1, math.ceil(min(BLOCK_ROWS / weight, row_count / partitions)))

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_id = TaskContext.get().partitionId() << 32
            for block_id, table in enumerate(_rebatch(batches, block_rows), first_id):
                yield pa.record_batch(
                    {"block_id": [block_id], "data": [pickle.dumps(pack(table))]}
                )

        df = materialise(rows.mapInArrow(pack_partition, _BLOCK_SCHEMA))
        sizes_df = df.groupBy(F.spark_partition_id()).agg(
            F.sum(F.length("data")).alias("size")
        )
        max_bytes, total_bytes = sizes_df.agg(F.max("size"), F.sum("size")).first()
        is_balanced = (
            not total_bytes or max_bytes <= _MAX_SKEW * total_bytes / partitions
        )
        num_chunks = partitions * math.ceil(
            row_count / (partitions * block_rows * STRETCH_BLOCKS)
        )
        return Blocks(
            df.coalesce(partitions) if is_balanced else df.repartition(partitions),
            partitions,
            num_chunks,
        )

    @staticmethod
    def numbered(
        datasets: Sequence["Blocks"], funcs: Sequence[Callable[[Any], Any]]
    ) -> "Blocks":
        """Union several datasets, mapping each block of dataset ``i`` to ``(i, funcs[i](block))``.

        Cores are divided among the datasets so that a pass runs in one wave of tasks, and each dataset is reduced
        as a separate shard. A dataset with more partitions than there are cores keeps its partition count.
        """
        cores = datasets[0].frame.sparkSession.sparkContext.defaultParallelism
        cores_per_dataset = max(2, cores // len(datasets))
        tasks = [
            (
                ds.partitions
                if ds.partitions > cores
                else min(ds.partitions, cores_per_dataset)
            )
            for ds in datasets
        ]

        def tag(index: int) -> DataFrame:
            func = funcs[index]
            df = materialise(
                _map_blocks(datasets[index].frame, lambda block: (index, func(block)))
            )
            return df.coalesce(tasks[index])

        return Blocks(
            reduce(DataFrame.union, map(tag, range(len(datasets)))),
            sum(tasks),
            tasks_per_shard=max(tasks),
        )

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *error: object) -> None:
        self.frame.unpersist()

    def rewrite(self, func: Callable[[Any], Any]) -> None:
        """Replace every block with ``func(block)`` and truncate the lineage."""
        previous_df, self.frame = (
            self.frame,
            materialise(_map_blocks(self.frame, func)).persist(),
        )
        previous_df.unpersist()

    def partition_by_id(self) -> None:
        """Repartition the blocks by ``block_id`` and cache them, so that cogroups on that key do not reshuffle them."""
        self.frame.unpersist()
        self.frame = self.frame.repartition(self.partitions, "block_id").persist()

    def flat_map(
        self, func: Callable[[Any], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and flatten the resulting batches into a DataFrame."""
        return self.frame.mapInArrow(
            lambda batches: (
                batch for block in unpacked(batches) for batch in func(block)
            ),
            schema,
        )

    def reduce(self, func: Callable[[Any], Any], merge: MergeFn = sum) -> Any:
        """Apply ``func`` to each block and merge the results into one value."""
        return self.reduce_each(lambda block: [(0, func(block))], merge)[0]

    def reduce_each(
        self, func: BlockShardFn, merge: MergeFn, value_bytes: int = 1
    ) -> dict[int, Any]:
        """Collect one merged value per shard. Intended for a few shards whose values total ``value_bytes``.

        Executors merge the partials until they fit in ``MAX_COLLECT_BYTES`` or only one per shard remains.
        """
        partials = self._partials(
            func, merge, max(1, min(FAN_IN, MAX_COLLECT_BYTES // value_bytes))
        ).toArrow()
        shards = partials["shard"].unique().to_pylist()
        return {
            shard: merged(partials.filter(pc.equal(partials["shard"], shard)), merge)
            for shard in shards
        }

    def reduce_by_shard(
        self, func: BlockShardFn, merge: MergeFn, finalise: Callable[[int, Any], Any]
    ) -> list:
        """Reduce and ``finalise`` aggregates that are too large to collect, returning the results in shard order."""
        return self.finish_by_shard(
            self._partials(func, merge, FAN_IN), merge, finalise
        )

    def finish_by_shard(
        self,
        partials_df: DataFrame,
        merge: MergeFn,
        finalise: Callable[[int, Any], Any],
    ) -> list:
        """Merge and ``finalise`` each shard's partials on the executors, then collect the results in shard order."""

        def finalise_shard(shard: tuple, partials: pa.Table) -> pa.Table:
            shard_id = shard[0].as_py()
            return serialise_partial(
                shard_id, 0, finalise(shard_id, merged(partials, merge))
            )

        results = (
            self.by_shard(partials_df)
            .applyInArrow(finalise_shard, PARTIAL_SCHEMA)
            .toArrow()
        )
        return list(unpacked([results.sort_by("shard")]))

    def by_shard(self, partials_df: DataFrame) -> GroupedData:
        return partials_df.repartitionById(self.partitions, "shard").groupBy("shard")

    def stream(
        self,
        func: PartitionShardFn,
        merge: MergeFn,
        side_df: DataFrame | None = None,
        unchunked: bool = False,
    ) -> DataFrame:
        """Compute a bounded number of partials per shard. Tasks emit each one immediately instead of buffering it.

        ``func`` receives ``STRETCH_BLOCKS`` blocks at a time, or an iterator over the whole partition if ``unchunked``.
        The side inputs in ``side_df`` (``shard``, ``data``) are replicated to every task, bypassing the driver.
        """
        partitions = self.partitions
        chunk_size = STRETCH_BLOCKS

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            _freeze_worker_gc()
            side_inputs, blocks = _read_task_inputs(batches)
            part_ids = itertools.count(TaskContext.get().partitionId(), partitions)
            for part, chunk in zip(
                part_ids,
                [blocks] if unchunked else itertools.batched(blocks, chunk_size),
            ):
                for shard, value in func(chunk, side_inputs):
                    yield from serialise_partial(shard, part, value).to_batches()

        partials_df = self._beside(side_df).mapInArrow(
            process_partition, PARTIAL_SCHEMA
        )
        return _tree_reduce_partials(
            partials_df,
            partitions if unchunked else self.stretches,
            merge,
            _PARTIALS_PER_TIER * FAN_IN,
        )

    def _beside(self, side_df: DataFrame | None) -> DataFrame:
        """Return the blocks with a null ``shard``, and all ``side_df`` rows next to each partition's first block."""
        null_shard = F.lit(None).cast("int").alias("shard")
        if side_df is None:
            return self.frame.select(null_shard, "data")
        null_row_df = self.frame.sparkSession.range(1, numPartitions=1).select(
            null_shard, F.lit(None).cast("binary")
        )
        values_df = (
            side_df.select("shard", F.col("data").alias("value"))
            .union(null_row_df)
            .repartition(1)
        )
        # The low 33 bits of this ID are the row number within the partition.
        flagged_df = self.frame.withColumn(
            "is_first", F.monotonically_increasing_id() % (1 << 33) == 0
        )
        joined_df = flagged_df.join(
            values_df.hint("shuffle_replicate_nl"), F.expr("is_first OR shard IS NULL")
        )
        return joined_df.select("shard", F.coalesce("value", "data").alias("data"))

    def _partials(
        self, func: BlockShardFn, merge: MergeFn, max_partials: int
    ) -> DataFrame:
        """Compute at most ``max_partials`` partial aggregates per shard."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            _freeze_worker_gc()
            tiers_by_shard = defaultdict(list)
            for block in unpacked(batches):
                for shard, value in func(block):
                    _add_tiered_partial(tiers_by_shard[shard], value, merge)
            for shard, tiers in tiers_by_shard.items():
                values = [value for tier in tiers for value in tier]
                value = merge(values) if len(values) > 1 else values[0]
                yield from serialise_partial(
                    shard, TaskContext.get().partitionId(), value
                ).to_batches()

        return _tree_reduce_partials(
            self.frame.mapInArrow(aggregate_partition, PARTIAL_SCHEMA),
            self.tasks_per_shard,
            merge,
            max_partials,
        )


def unpacked(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[Any]:
    """Yield the deserialised values of the ``data`` column."""
    for batch in batches:
        for payload in batch["data"]:
            yield pickle.loads(payload.as_buffer())


def merge_elementwise(merge: MergeFn) -> MergeFn:
    """Return a function that merges equal-length lists element-wise."""
    return lambda parts: [merge(list(values)) for values in zip(*parts, strict=True)]


def merged(partials: pa.Table, merge: MergeFn) -> Any:
    return merge(list(unpacked([partials.sort_by("part")])))


def serialise_partial(shard: int, part: int, value: Any) -> pa.Table:
    return pa.table(
        {
            "shard": pa.array([shard], pa.int32()),
            "part": [part],
            "data": [pickle.dumps(value)],
        }
    )


@cache
def _freeze_worker_gc() -> None:
    """Exempt the libraries that this worker has loaded from garbage collection.

    A PySpark worker runs a full collection after every task, which otherwise takes longer than a short pass.
    """
    gc.freeze()


def _add_tiered_partial(tiers: list[list], value: Any, merge: MergeFn) -> None:
    """Add a partial using size-tiered merging, which avoids copying a large aggregate for every block."""
    for tier in tiers:
        tier.append(value)
        if len(tier) < _PARTIALS_PER_TIER:
            return
        value = merge(tier)
        tier.clear()
    tiers.append([value])


def _map_blocks(df: DataFrame, func: Callable[[Any], Any]) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block in zip(batch["block_id"], unpacked([batch])):
                yield pa.record_batch(
                    {"block_id": [block_id], "data": [pickle.dumps(func(block))]}
                )

    return df.mapInArrow(map_partition, _BLOCK_SCHEMA)


def _read_task_inputs(
    batches: Iterator[pa.RecordBatch],
) -> tuple[dict[int, Any], Iterator[Any]]:
    """Split a task's input into side inputs and blocks. All side inputs must precede the second block."""
    side_inputs = {}

    def iter_blocks() -> Iterator[Any]:
        for batch in batches:
            for shard, value in zip(batch["shard"].to_pylist(), unpacked([batch])):
                if shard is None:
                    yield value
                else:
                    side_inputs[shard] = value

    blocks = iter_blocks()
    return side_inputs, itertools.chain(list(itertools.islice(blocks, 2)), blocks)


def _tree_reduce_partials(
    partials_df: DataFrame, num_partials: int, merge: MergeFn, max_partials: int
) -> DataFrame:
    """Tree-reduce each shard's partials from ``num_partials`` to at most ``max_partials``."""

    def merge_group(key: tuple, partials: pa.Table) -> pa.Table:
        return serialise_partial(
            key[0].as_py(), key[1].as_py(), merged(partials, merge)
        )

    while num_partials > max_partials:
        num_partials = math.ceil(num_partials / FAN_IN)
        rekeyed_df = partials_df.withColumn("part", F.col("part") % num_partials)
        partials_df = rekeyed_df.groupBy("shard", "part").applyInArrow(
            merge_group, PARTIAL_SCHEMA
        )
    return partials_df


def _rebatch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    remainder = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch])
        while len(table) >= rows:
            yield table.slice(0, rows)
            table = table.slice(rows)
        remainder = table.to_batches() if len(table) else []
    if remainder:
        yield pa.Table.from_batches(remainder)
