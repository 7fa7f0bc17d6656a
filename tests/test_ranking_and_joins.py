import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.errors import SizeLimitError
from tabwright.operators import joins, ranking
from tabwright.runtime import bounds
from tests.helpers import collect_as_pandas, rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows share a hot key, and a tenth of the rest have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id % 40) END AS key"
    return spark.range(600, numPartitions=6).selectExpr("id", key_expr)


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_totals_accumulate_across_range_partitions(skewed, many_ranges):
    totals_pdf = collect_as_pandas(
        ranking.running_totals(skewed, ["key"], [F.desc("id")], {"ids": F.col("id")}),
        "id",
    )[::-1]
    ids_by_key = totals_pdf.groupby("key", dropna=False).id
    assert (totals_pdf.ids == ids_by_key.cumsum()).all() and (
        totals_pdf.ids_total == ids_by_key.transform("sum")
    ).all()


def test_global_row_numbers_are_consecutive(skewed, many_ranges):
    assert (
        collect_as_pandas(
            ranking.numbered(skewed, [], ["id"], "number", start=0), "id"
        ).number
        == np.arange(600)
    ).all()


def test_values_at_ranks_raises_when_rank_is_outside_probe_bounds(spark):
    values_df = spark.range(100).selectExpr("0 AS group_no", "id AS value")
    assert ranking.values_at_ranks(
        values_df, [ranking.RankProbe(0, 50, 40, 60)], 21
    ) == [49]
    with pytest.raises(RuntimeError, match="bracket"):
        ranking.values_at_ranks(values_df, [ranking.RankProbe(0, 5, 40, 60)], 21)


def test_only_hot_keys_are_salted_and_replicated(skewed):
    hot_keys = joins.HotKeys(skewed, "key", rows_per_piece=50)
    salted_df = hot_keys.deal(skewed)
    replicated_df = hot_keys.copy(skewed.select("key").distinct())
    assert (
        salted_df.groupBy("key", joins.SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 70
    )
    assert rows(replicated_df.groupBy("key").count().where("count > 1")) == [("hot", 4)]


def test_hot_key_in_single_partition_is_spread_evenly_across_salt_buckets(spark):
    single_partition_df = spark.range(5_000, numPartitions=1).withColumn(
        "key", F.lit("hot")
    )
    salted_df = joins.HotKeys(single_partition_df, "key", rows_per_piece=1_000).deal(
        single_partition_df
    )
    bucket_sizes = collect_as_pandas(salted_df.groupBy(joins.SALT_COLUMN).count())[
        "count"
    ]
    assert len(bucket_sizes) == 5 and bucket_sizes.between(900, 1_100).all()


def test_shuffle_and_broadcast_lookup_joins_return_same_rows(
    spark, skewed, tiny_limits
):
    lookup_df = bounds.local_table(
        spark, [("hot", 1), (None, 2), ("7", 3), ("unused", 4)], "key string, found int"
    )
    value_by_key = dict(lookup_df.collect())
    expected = sorted(
        ((row.id, row.key, value_by_key.get(row.key)) for row in skewed.collect()),
        key=repr,
    )
    assert rows(joins.lookup_join(skewed, lookup_df, "key", lookup_bytes=0)) == expected
    assert (
        rows(
            joins.lookup_join(
                skewed, lookup_df, "key", bounds.measure_size_bytes(lookup_df)
            )
        )
        == expected
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(bounds.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(SizeLimitError):
        bounds.collect_bounded(spark.range(4), 3, "rows")
