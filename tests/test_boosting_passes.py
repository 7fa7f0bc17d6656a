from contextlib import ExitStack

import numpy as np
import pytest
from tabwright.learners.blocks import Blocks


def test_combined_folds_use_one_partition_per_core(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    ids_df = spark.range(600, numPartitions=6)
    with ExitStack() as stack:
        folds = [
            stack.enter_context(
                Blocks.packed(ids_df, 600, lambda table: table["id"].to_numpy(), 1)
            )
        ] * 3
        combined = stack.enter_context(Blocks.numbered(folds, [len, sum, len]))
        assert combined.frame.rdd.getNumPartitions() == 6
        assert combined.reduce_each(lambda block: [block], sum) == {
            0: 600,
            1: 599 * 300,
            2: 600,
        }
