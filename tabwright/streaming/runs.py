"""Utilities for starting streaming queries and replaying stored tables as streams."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabwright.runtime import storage

REPLAY_BATCHES = 3

_STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_LEAST_PARTITION_BYTES = 1 << 19
_MOST_PARTITION_BYTES = 1 << 30
_config_lock = threading.Lock()


@dataclass(frozen=True)
class Run:
    """Output location and execution settings for a streaming query.

    The query stops after processing all available data unless ``keep_running`` is set. ``state_partitions``
    defaults to the session's shuffle partition count and cannot be changed after the first start.
    """

    output: str
    keep_running: bool = False
    state_partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, resuming from ``<output>/checkpoint`` if it exists.

        Duplicates can arrive weeks late, so deduplication state never expires. Unless the session
        configures a state store provider, RocksDB is used so the state need not fit in the executor heap.
        """
        writer = writer.option("checkpointLocation", f"{self.output}/checkpoint")
        if not self.keep_running:
            writer = writer.trigger(availableNow=True)
        settings = {
            _STATE_STORE_CONFIG_KEY: spark.conf.get(
                _STATE_STORE_CONFIG_KEY, _ROCKSDB_PROVIDER
            )
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _temporary_conf(spark, settings):
            return writer.start()


def file_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory, reading at most ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def create_replay_stream(
    spark: SparkSession, table_path: str, schema: str, num_batches: int = REPLAY_BATCHES
) -> tuple[DataFrame, Run]:
    """Return a stream that replays a table in about ``num_batches`` micro-batches, and a new config sized for it.

    A table with enough files is streamed in place. Otherwise it is first rewritten into smaller files.
    """
    output_dir = storage.unique_folder_path(spark, "replay")
    table_bytes = storage.stored_bytes(spark, table_path)
    parallelism = min(
        spark.sparkContext.defaultParallelism, table_bytes // _LEAST_PARTITION_BYTES
    )
    config = Run(
        output_dir,
        state_partitions=max(2, parallelism, table_bytes // _MOST_PARTITION_BYTES),
    )
    source_df = spark.read.schema(schema).parquet(table_path)
    if len(source_df.inputFiles()) < num_batches:
        table_path = f"{output_dir}/inbox"
        source_df.write.option(
            "maxRecordsPerFile", ceil(source_df.count() / num_batches)
        ).parquet(table_path)
        source_df = spark.read.schema(schema).parquet(table_path)
    return (
        file_stream(
            spark,
            table_path,
            schema,
            max(1, ceil(len(source_df.inputFiles()) / num_batches)),
        ),
        config,
    )


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate a stream on ``key_col``, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side step, so a heavily redelivered key would overload a
    single task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key_col], return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key_col]
    )


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can be restored right after."""
    with _config_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
