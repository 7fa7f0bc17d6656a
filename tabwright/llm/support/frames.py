"""Session setup, intermediate tables and skew-resistant group aggregates."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.values import column
from tabwright.runtime import bounds, storage
from tabwright.runtime.session import limit_batch_bytes, ship_package

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_executors(spark: SparkSession) -> None:
    """Configure the executors for text processing in Python.

    Tasks need roughly 20 times the batch size in memory, so a batch byte limit is set unless the
    session already has one. The limit does not affect results.
    """
    ship_package(spark)
    limit_batch_bytes(spark)


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(col_name).cast("string")), F.lit(""))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back, so it is computed once and survives executor loss."""
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IntermediateTables:
    """Stores the intermediate results of one job in a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = storage.unique_folder_path(spark, purpose)
        self._numbers = itertools.count()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        return materialise(df, f"{self._folder}/{next(self._numbers):03d}-{name}")


def broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``ids_df`` allows, to avoid shuffling the other side of a join."""
    return (
        F.broadcast(ids_df)
        if bounds.fits_broadcast(bounds.measure_size_bytes(ids_df))
        else ids_df
    )


def hash_sample(df: DataFrame, key: str, max_rows: int, total_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` of roughly ``total_rows`` rows by ``key`` hash, sorting only about twice as many."""
    key_hash = F.xxhash64(column(key))
    return (
        df.filter(F.pmod(key_hash, F.lit(max(1, total_rows))) < 2 * max_rows + 32)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_group_minimum(
    df: DataFrame, key: str, value: Column, output_col: str, spread_by: str
) -> DataFrame:
    """Add the minimum ``value`` per ``key`` as ``output_col``, dropping rows with a null key.

    To handle skew, rows are salted by ``spread_by`` across all partitions. Only the per-salt minima are combined.
    """
    salted_df = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    group_min_df = (
        salted_df.groupBy(key, "_salt")
        .agg(F.min(value).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(key)))
    )
    return salted_df.join(group_min_df, [key, "_salt"]).drop("_salt")
