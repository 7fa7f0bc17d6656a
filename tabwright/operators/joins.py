"""Skew-aware joins that salt hot keys to keep partitions balanced."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import AtomicType, IntegralType

from tabwright.functions.sql import quote_identifier
from tabwright.runtime import bounds

SALT_COLUMN = "_piece"
GROUP_ROWS = 100_000

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_GROUP = 1_000


class HotKeys:
    """Detect join keys with more than ``rows_per_piece`` rows and split them across salt buckets.

    Join ``deal(rows)`` to ``copy(lookup)`` on both the key and ``SALT_COLUMN``. Unlike salting
    every key, this replicates lookup rows only for hot keys.
    """

    def __init__(self, rows: DataFrame, key: str, rows_per_piece: float):
        hot_keys_df = (
            rows.groupBy(F.col(key).alias("_hot_key"))
            .agg(F.ceil(F.count("*") / rows_per_piece).alias("_pieces"))
            .where("_pieces > 1")
            .orderBy(F.desc("_pieces"))
            .limit(_MAX_HOT_KEYS)
        )
        self.key = key
        self.schema = hot_keys_df.schema
        self.found = hot_keys_df.collect()

    def deal(self, rows: DataFrame) -> DataFrame:
        """Salt each row by hashing its integer columns (such as an ID) and its partition ID.

        The columns spread a key confined to one partition, and the partition ID spreads a key whose
        rows are all duplicates. A retried task reads the same rows, so it assigns the same salts.
        """
        atomic_fields = [
            field for field in rows.schema if isinstance(field.dataType, AtomicType)
        ]
        int_fields = [
            field
            for field in atomic_fields
            if isinstance(field.dataType, IntegralType) and field.name != self.key
        ]
        hash_args = ", ".join(
            [
                "spark_partition_id()",
                *(
                    quote_identifier(field.name)
                    for field in int_fields or atomic_fields
                ),
            ]
        )
        salted_df = (
            rows.withColumn("_salt", F.expr(f"xxhash64({hash_args})"))
            if self.found
            else rows
        )
        return self._with_piece(salted_df, "pmod(_salt, coalesce(_pieces, 1))").drop(
            "_salt"
        )

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt bucket of its key."""
        return self._with_piece(
            lookup, "explode(sequence(0L, coalesce(_pieces, 1) - 1))"
        )

    def _with_piece(self, df: DataFrame, salt_sql: str) -> DataFrame:
        if not self.found:
            return df.withColumn(SALT_COLUMN, F.lit(0))
        hot_keys_df = F.broadcast(
            bounds.local_table(df.sparkSession, self.found, self.schema)
        )
        joined_df = df.join(
            hot_keys_df, F.col(self.key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return joined_df.withColumn(SALT_COLUMN, F.expr(salt_sql)).drop(
            "_hot_key", "_pieces"
        )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_bytes: int,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Left join a lookup table that is unique on ``key``, using null-safe equality.

    Broadcast the lookup if its measured ``lookup_bytes`` fit; otherwise shuffle and salt hot keys.
    Salting requires a count, so streams must do it inside ``foreachBatch``. Pass ``keys`` to read
    the key column of ``rows`` from a source that is cheaper to count.
    """
    join_condition = F.col(key).eqNullSafe(F.col("_lookup_key"))
    if bounds.fits_broadcast(lookup_bytes):
        lookup = F.broadcast(lookup)
    else:
        hot_keys = HotKeys(rows if keys is None else keys, key, bounds.ROWS_PER_TASK)
        rows = hot_keys.deal(rows)
        lookup = hot_keys.copy(lookup)
        join_condition &= F.col(SALT_COLUMN) == F.col("_lookup_piece")
    lookup = lookup.withColumnsRenamed(
        {key: "_lookup_key", SALT_COLUMN: "_lookup_piece"}
    )
    return rows.join(lookup, join_condition, "left").drop(
        "_lookup_key", "_lookup_piece", SALT_COLUMN
    )


def cogroup_in_pieces(
    source: DataFrame,
    source_rows: int,
    send: Callable[[DataFrame], DataFrame],
    lookup: DataFrame,
    key: str,
    tasks: int,
) -> PandasCogroupedOps:
    """Cogroup ``send(source)`` with ``lookup``, salting hot keys to bound the source rows per group.

    Each group gets all lookup rows for its key. ``send`` maps each source row to any number of
    distinct keys. It may be expensive, so hot keys are detected by applying it to a sample.
    """
    keyed_df, group_cols = send(source), [key]
    if source_rows > GROUP_ROWS:
        fraction = min(1.0, _SAMPLED_ROWS_PER_GROUP / GROUP_ROWS)
        hot_keys = HotKeys(
            send(source.sample(fraction, seed=0)), key, GROUP_ROWS * fraction
        )
        keyed_df, lookup, group_cols = (
            hot_keys.deal(keyed_df),
            hot_keys.copy(lookup),
            [key, SALT_COLUMN],
        )
    left, right = (
        df.repartition(tasks, *group_cols).groupBy(*group_cols)
        for df in (keyed_df, lookup)
    )
    return left.cogroup(right)
