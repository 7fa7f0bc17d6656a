"""Running totals, row numbers and order statistics for groups too large for one task."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.sql import quote_identifier
from tabwright.functions.values import column
from tabwright.runtime import bounds
from tabwright.runtime.storage import materialise


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    largest_group: int | None = None,
) -> DataFrame:
    """Add each measure's inclusive running sum as ``<name>`` and its group total as ``<name>_total``.

    A plain window sorts an entire group in one task, so it is used only when ``largest_group``
    is known to be small. Otherwise the rows are range-partitioned on the sort order, summed
    within each partition, and offset by the sums from the other partitions.
    """
    group_cols = [column(name) for name in by]
    if largest_group is not None and largest_group <= bounds.ROWS_PER_TASK:
        return df.withColumns(_window_sums(measures, group_cols, order_by))

    # Range boundaries are sampled, so materialise the result to keep them stable across both reads.
    partitioned_df = materialise(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumn("_group", F.struct(*group_cols))
    local_sums = _window_sums(measures, ["_range", *group_cols], order_by)
    return (
        partitioned_df.join(
            F.broadcast(_cross_partition_sums(partitioned_df, measures)),
            ["_range", "_group"],
            "left",
        )
        .withColumns(
            {
                name: local_sums[name]
                + F.expr(f"coalesce(_elsewhere.{quote_identifier(name)}, 0)")
                for name in local_sums
            }
        )
        .drop("_range", "_group", "_elsewhere")
    )


def _window_sums(
    measures: Mapping[str, Column],
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> dict[str, Column]:
    group_window = Window.partitionBy(*partition_by)
    running_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        name: F.sum(measure).over(running_window) for name, measure in measures.items()
    }
    return running_sums | {
        f"{name}_total": F.sum(measure).over(group_window)
        for name, measure in measures.items()
    }


def _cross_partition_sums(
    partitioned_df: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """For each partition of a multi-partition group, sum the preceding partitions and all other partitions.

    Only a partition's first and last groups can cross a boundary, so there are at most two rows per partition.
    """
    subtotals_df = partitioned_df.groupBy("_range", "_group").agg(
        *[F.sum(measures[name]).alias(name) for name in measures]
    )
    sums = _window_sums(
        {name: F.col(name) for name in measures}, ["_group"], ["_range"]
    )
    offsets = [
        (sums[name] - F.col(name.removesuffix("_total"))).alias(name) for name in sums
    ]
    num_partitions = F.count("*").over(Window.partitionBy("_group"))
    offsets_df = subtotals_df.select(
        "_range",
        "_group",
        F.struct(*offsets).alias("_elsewhere"),
        num_partitions.alias("ranges"),
    )
    return offsets_df.filter("ranges > 1").drop("ranges")


def numbered(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    largest_group: int | None = None,
) -> DataFrame:
    """Assign consecutive row numbers within each group, in sort order."""
    numbered_df = running_totals(
        df, by, order_by, {output_col: F.lit(1)}, largest_group
    )
    return numbered_df.withColumn(output_col, F.col(output_col) + (start - 1)).drop(
        f"{output_col}_total"
    )


class RankProbe(NamedTuple):
    """A query for a group's ``rank``-th smallest value, known to be in the interval ``[low, high]``."""

    group_no: int
    rank: int
    low: float
    high: float


def values_at_ranks(
    values_df: DataFrame, probes: Sequence[RankProbe], max_interval_rows: int
) -> list:
    """Return the exact value at each probe's rank in one pass over ``values_df`` (``group_no``, ``value``).

    Values below a probe's interval are only counted and those above it are filtered out, so at most
    ``max_interval_rows`` values per probe are shuffled and sorted.
    """
    if not probes:
        return []
    value_type = values_df.schema["value"].dataType.simpleString()
    probes_df = bounds.local_table(
        values_df.sparkSession,
        [(index, *probe) for index, probe in enumerate(probes)],
        f"probe int, group_no int, rank bigint, low {value_type}, high {value_type}",
    )
    counts_df = (
        values_df.join(F.broadcast(probes_df), "group_no")
        .filter("value <= high")
        .groupBy(
            "probe", "rank", F.expr("if(value >= low, value, NULL)").alias("value")
        )
        .count()
    )
    order_by = [F.asc_nulls_first("value")]
    matches_df = running_totals(
        counts_df, ["probe"], order_by, {"reached": F.col("count")}, max_interval_rows
    )
    matches_df = matches_df.filter(
        "rank > reached - count AND rank <= reached AND value IS NOT NULL"
    )
    values_by_probe = dict(matches_df.select("probe", "value").collect())
    if len(values_by_probe) < len(probes):
        raise RuntimeError(
            "A rank lies outside its bracket: the rows changed or their keys repeat."
        )
    return [values_by_probe[index] for index in range(len(probes))]
