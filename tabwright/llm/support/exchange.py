"""Shuffle one small record per word of a corpus, packing many records into each Spark row.

Stored as a Spark row, an n-gram takes several times the space of its source text. Instead, each task
sends each shard one compressed message of integer columns. Spark handles shuffle, spill and recovery.
"""

import itertools
import math
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.support.frames import get_shuffle_partitions
from tabwright.runtime.bounds import task_count

MESSAGE_SCHEMA = "address long, records binary"
FAN_OUT = 1024

ShardHandler = Callable[[int, Iterator[np.ndarray]], Iterable[pa.RecordBatch]]

_SHARDS_PER_TASK = 5
_CHUNK_BYTES = 40 << 20
_SHAPE_HEADER = struct.Struct("<II")
_OVERFLOW_MARKER = 0xFFFFFFFF
# The savings come from entropy coding, so minimise the time spent on match finding.
_COMPRESSION = {
    "strategy": zstandard.STRATEGY_FAST,
    "window_log": 17,
    "hash_log": 6,
    "min_match": 7,
}


@dataclass(frozen=True)
class Exchange:
    """Routes records (see ``keys`` for the layout) to numbered shards.

    A task writes at most ``fan_out`` messages per batch to keep messages large. With more shards
    than that, records are first routed by shard range, then repacked for the next hop.
    """

    shards: int
    fan_out: int

    @classmethod
    def between(cls, shards: int) -> "Exchange":
        return cls(shards, FAN_OUT)

    def send(self, shard: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        """Build the messages that route each record to its ``shard``."""
        return _build_messages(shard, records, self._strides()[0])

    def receive(
        self,
        messages: DataFrame,
        handler: ShardHandler,
        schema: str = MESSAGE_SCHEMA,
        divisible: bool = False,
        always: range = range(0),
    ) -> DataFrame:
        """Call ``handler(shard, chunks)`` for each shard, passing its records in chunks of bounded size.

        Set ``divisible`` if ``handler`` does not need all of a shard's records in one call, so that
        Spark can split skewed shards across tasks. Shards in ``always`` are processed even if they
        receive no records.
        """
        for stride in self._strides()[1:]:
            messages = _apply_handler(
                messages.hint("rebalance", "address"),
                partial(_relay, stride),
                MESSAGE_SCHEMA,
            )
        if always:
            shards = messages.sparkSession.range(
                always.start, always.stop, always.step, 1
            )
            messages = messages.union(shards.select("id", F.lit(None).cast("binary")))
        if divisible:
            # With this many partitions, shards rarely share one, so only oversized shards get split.
            num_partitions = max(
                get_shuffle_partitions(messages.sparkSession), 2 * self.shards
            )
            return _apply_handler(
                messages.hint("rebalance", num_partitions, "address"), handler, schema
            )
        num_tasks = get_task_count(messages.sparkSession, len(always) or self.shards)
        return _apply_handler(
            messages.repartition(num_tasks, "address"), handler, schema
        )

    def _strides(self) -> list[int]:
        """Return the number of shards per address for each hop."""
        strides = [1]
        while math.ceil(self.shards / strides[0]) > self.fan_out:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def get_task_count(spark: SparkSession, shards: int) -> int:
    """Return the number of tasks, assigning several shards to each to amortise task startup cost."""
    return task_count(spark, shards, _SHARDS_PER_TASK)


def _build_messages(
    shard: np.ndarray, records: np.ndarray, stride: int
) -> pa.RecordBatch:
    if stride > 1:
        shard, records = shard // stride, np.vstack([records, shard])
    min_address = int(shard.min()) if len(shard) else 0
    buckets = (shard - min_address).astype(np.uint16)
    order = np.argsort(buckets, kind="stable")
    sizes = np.bincount(buckets)
    nonempty_buckets = np.flatnonzero(sizes)
    ends = np.cumsum(sizes)
    compressor = zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters(**_COMPRESSION)
    )
    records = records.take(order, axis=1)
    packed = [
        _pack(records[:, ends[i] - sizes[i] : ends[i]], compressor)
        for i in nonempty_buckets
    ]
    return pa.record_batch(
        {
            "address": nonempty_buckets + min_address,
            "records": pa.array(packed, pa.binary()),
        }
    )


def _pack(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress each column as four separately entropy-coded byte planes, then append the 64-bit overflow values."""
    clamped = np.minimum(records.view(np.uint64), _OVERFLOW_MARKER).astype("<u4")
    planes = clamped.view(np.uint8).reshape(*records.shape, 4).transpose(0, 2, 1).copy()
    stream = compressor.compressobj()
    parts = [_SHAPE_HEADER.pack(*records.shape)]
    for plane in planes.reshape(-1, records.shape[1]):
        parts += stream.compress(plane), stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    parts += stream.compress(records[clamped == _OVERFLOW_MARKER]), stream.flush()
    return b"".join(parts)


def _unpack(messages: list[bytes]) -> np.ndarray:
    shapes = [_SHAPE_HEADER.unpack_from(message) for message in messages]
    records = np.empty(
        (shapes[0][0], sum(num_rows for _, num_rows in shapes)), np.int64
    )
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    for message, (num_cols, num_rows) in zip(messages, shapes):
        payload = decompressor.decompress(
            message[_SHAPE_HEADER.size :], max_output_size=12 * num_cols * num_rows
        )
        planes = np.frombuffer(payload, np.uint8, 4 * num_cols * num_rows).reshape(
            num_cols, 4, num_rows
        )
        clamped = np.stack([planes[:, plane] for plane in range(4)], axis=2).view(
            "<u4"
        )[..., 0]
        target = records[:, offset : offset + num_rows]
        target[:] = clamped
        target[clamped == _OVERFLOW_MARKER] = np.frombuffer(
            payload, np.int64, offset=planes.size
        )
        offset += num_rows
    return records


def _unpack_chunks(messages: Iterable[bytes | None]) -> Iterator[np.ndarray]:
    """Unpack messages into chunks, skipping nulls. Records with different column counts go in separate chunks."""
    by_width, buffered_bytes = defaultdict(list), 0
    for message in filter(None, messages):
        num_cols, num_rows = _SHAPE_HEADER.unpack_from(message)
        by_width[num_cols].append(message)
        buffered_bytes += 8 * num_cols * num_rows
        if buffered_bytes >= _CHUNK_BYTES:
            yield from map(_unpack, by_width.values())
            by_width, buffered_bytes = defaultdict(list), 0
    yield from map(_unpack, by_width.values())


def _relay(
    stride: int, _: int, chunks: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        yield _build_messages(chunk[-1], chunk[:-1], stride)


def _apply_handler(
    partitioned_df: DataFrame, handler: ShardHandler, schema: str
) -> DataFrame:
    def handle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["address"].to_pylist(), batch["records"].to_pylist())
        )
        for address, group in itertools.groupby(rows, itemgetter(0)):
            yield from handler(address, _unpack_chunks(message for _, message in group))

    return partitioned_df.sortWithinPartitions("address").mapInArrow(
        handle_partition, schema
    )
