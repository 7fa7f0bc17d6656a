import numpy as np
import pyarrow as pa
import pytest

from tabwright.learners import blocks
from tabwright.learners.base import Examples
from tabwright.learners.binning import find_bins


@pytest.fixture
def packed(spark, monkeypatch):
    """Yield IDs 0 to 39,999 packed into five partitions, with partial results merged by a three-level tree reduction."""
    for name, value in {
        "BLOCK_ROWS": 1_000,
        "MOST_ROWS_PER_TASK": 8_000,
        "FAN_IN": 2,
    }.items():
        monkeypatch.setattr(blocks, name, value)
    with blocks.Blocks.packed(
        spark.range(40_000), 40_000, lambda table: table["id"].to_numpy(), 10**6
    ) as id_blocks:
        yield id_blocks


def test_reductions_process_each_row_once_even_after_cache_eviction(spark, packed):
    packed.rewrite(lambda ids: ids * 2)
    assert packed.reduce(lambda ids: ids.sum()) == 40_000 * 39_999
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    counts_by_remainder = packed.reduce_by_shard(
        lambda ids: enumerate(np.bincount(ids % 3)), sum, lambda _, count: count
    )
    assert counts_by_remainder == [13_334, 13_333, 13_333]


def test_bins_are_exact_for_low_cardinality_and_tight_ranges_otherwise(packed):
    def make_features(ids):
        return np.array([ids % 3, np.exp(ids / 999), ids * 0])

    packed.rewrite(lambda ids: Examples(make_features(ids), ids, ids))
    bins = find_bins(packed, max_bins=10)
    values = make_features(np.arange(40_000))
    assert list(bins.starts) == [0, 3, 13, 14] and list(bins.low[:3]) == list(
        bins.high[:3]
    ) == [0, 1, 2]
    values_by_bin = [values[1, bins.codes(values)[1] == code] for code in range(10)]
    assert [
        (bin_values.min(), bin_values.max()) for bin_values in values_by_bin
    ] == list(zip(bins.low[3:13], bins.high[3:13]))


def test_stream_flushes_partials_per_block_group_and_sends_side_input_to_every_task(
    spark, packed, monkeypatch
):
    monkeypatch.setattr(blocks, "STRETCH_BLOCKS", 3)
    factors_df = spark.createDataFrame(
        pa.concat_tables(
            [blocks.serialise_partial(shard, 0, shard + 2) for shard in (0, 1)]
        )
    )

    def scale_row_counts(block_group, factors):
        return [
            (shard, factor * sum(map(len, block_group)))
            for shard, factor in factors.items()
        ]

    partials_df = packed.stream(scale_row_counts, sum, factors_df)
    assert max(blocks.unpacked([partials_df.toArrow()])) <= 3 * 3_000
    assert packed.finish_by_shard(partials_df, sum, lambda _, total: total) == [
        80_000,
        120_000,
    ]


def test_arrow_batch_size_is_bounded_for_large_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 1)

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    with blocks.Blocks.packed(
        spark.newSession().range(32), 32, lambda _: bytes(1 << 20), 10**6
    ) as large_blocks:
        assert (
            max(
                large_blocks.frame.mapInArrow(get_batch_sizes, "size bigint").collect()
            ).size
            < 6 << 20
        )
