"""Idempotent Parquet sinks that give ``foreachBatch`` exactly-once writes.

Each micro-batch is committed by a single rename to a directory named after its batch ID. A failure
therefore never exposes a partial batch, and a replay can detect that the batch is already committed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabwright.runtime import storage
from tabwright.sources.sinks import write_table

MergeFunction = Callable[[DataFrame], DataFrame]


class AppendTable:
    """An append-only table that holds the rows of every micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        path = f"{self.folder}/batch_no={batch_id}"
        if storage.exists(self.spark, path):
            _consume_batch(batch_df)
        else:
            write_table(batch_df, path)

    def read(self) -> DataFrame:
        paths = [self.folder] if storage.exists(self.spark, self.folder) else []
        return self.spark.read.schema(self.schema).parquet(*paths).drop("batch_no")


class KeyedTable:
    """A merge-on-read table with one current row per key.

    ``merge`` must reduce its input to one row per key and be associative and commutative.

    An upsert writes only the keys in its batch, and readers merge these changes into the latest
    snapshot. Every ``snapshot_every`` batches the table is compacted into a new snapshot instead,
    which bounds read cost. Older directories are then no longer read and can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: MergeFunction,
        snapshot_every: int,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.merge = merge
        self.snapshot_every = snapshot_every

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        current_paths = self._current_folders()
        batch_prefix = f"{batch_id:012}"
        if current_paths and current_paths[-1].rpartition("/")[2] >= batch_prefix:
            _consume_batch(batch_df)
        elif len(current_paths) < self.snapshot_every:
            write_table(self.merge(batch_df), f"{self.folder}/{batch_prefix}-changes")
        else:
            existing_df = batch_df.sparkSession.read.schema(self.schema).parquet(
                *current_paths
            )
            write_table(
                self.merge(existing_df.unionByName(batch_df)),
                f"{self.folder}/{batch_prefix}-snapshot",
            )

    def read(self) -> DataFrame:
        current_paths = self._current_folders()
        df = self.spark.read.schema(self.schema).parquet(*current_paths)
        return self.merge(df) if len(current_paths) > 1 else df

    def _current_folders(self) -> list[str]:
        """Return the paths of the latest snapshot and all subsequent change directories."""
        names = [
            name
            for name in storage.list_names(self.spark, self.folder)
            if name[0].isdigit()
        ]
        snapshot_indices = [
            i for i, name in enumerate(names) if name.endswith("-snapshot")
        ]
        return [
            f"{self.folder}/{name}"
            for name in names[max(snapshot_indices, default=0) :]
        ]


def _consume_batch(batch_df: DataFrame) -> None:
    """Write an already committed batch to the noop sink, since streaming state only advances if it is evaluated."""
    batch_df.write.format("noop").mode("append").save()
