"""Quantiles, descriptive statistics and outlier counts. Non-finite values are ignored."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions import sql
from tabwright.functions.values import column
from tabwright.operators.profile import aggregate_rows
from tabwright.operators.ranking import RankProbe, values_at_ranks

QUARTILES = (0.25, 0.5, 0.75)
IQR_MULTIPLIER = 1.5

# Approximate quantiles have a relative rank error of at most about 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000

# Order-preserving logarithmic buckets, each 0.1% wide. The offset keeps the scaled logarithm of the
# smallest double positive, and the full range of doubles needs fewer than three million buckets.
_BUCKET_SQL = (
    "if(value = 0, 0L, bigint(signum(value)) * (floor(ln(abs(value)) * 1000) + 750000))"
)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles per column, interpolating linearly at position ``p * (n - 1)``.

    Spark's ``percentile`` collects all distinct values in one task. To avoid that, the first pass
    builds a fine-grained histogram and the second sorts only the buckets containing a target rank.
    Buckets with a single distinct value, typical of discrete columns, skip the second pass.
    """
    if not columns:
        return {}
    values_df = _unpivot_finite_values(df, columns)
    group_sizes = {}
    values_by_rank = {}
    probes = []
    max_bucket_size = 0
    for bucket in _buckets_at_quantiles(values_df, probabilities).collect():
        group_sizes[bucket.group_no] = bucket.n
        if bucket.low == bucket.high:
            values_by_rank[bucket.group_no, bucket.rank] = bucket.low
        else:
            probes.append(
                RankProbe(bucket.group_no, bucket.rank, bucket.low, bucket.high)
            )
            max_bucket_size = max(max_bucket_size, bucket.size)
    if probes:
        unresolved_df = _unpivot_finite_values(
            df, columns, only={probe.group_no for probe in probes}
        )
        for probe, value in zip(
            probes, values_at_ranks(unresolved_df, probes, max_bucket_size)
        ):
            values_by_rank[probe.group_no, probe.rank] = value

    def interpolate_quantile(index: int, probability: float) -> float | None:
        if index not in group_sizes:
            return None
        position = probability * (group_sizes[index] - 1)
        lower = values_by_rank[index, math.floor(position) + 1]
        upper = values_by_rank[index, math.ceil(position) + 1]
        fraction = position % 1
        return lower if lower == upper else lower * (1 - fraction) + upper * fraction

    return {
        name: [interpolate_quantile(index, p) for p in probabilities]
        for index, name in enumerate(columns)
    }


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute approximate quantiles per column in one pass, with a small rank error."""
    if not columns:
        return {}
    quantiles_df = df.agg(
        *[
            F.expr(approx_quantiles_sql(sql.finite(name), probabilities))
            for name in columns
        ]
    )
    return {
        name: quantiles or [None] * len(probabilities)
        for name, quantiles in zip(columns, quantiles_df.first())
    }


def approx_quantiles_sql(value_sql: str, probabilities: Sequence[float]) -> str:
    """Build the SQL aggregate used for all approximate quantiles."""
    return (
        f"percentile_approx({value_sql}, {sql.array(probabilities)}, {SKETCH_ACCURACY})"
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact quartiles."""
    quartiles = exact_quantiles(df, columns, QUARTILES)
    row_specs = [
        {
            "column_name": sql.literal(name),
            **_summary_stats_sql(sql.finite(name)),
            "quartiles": sql.array(values, "double"),
        }
        for name, values in quartiles.items()
    ]
    return _select_report_columns(aggregate_rows(df, row_specs), [])


def describe_approx(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Approximate ``describe`` per group in one pass, omitting columns with no finite values in a group."""
    row_specs = [
        {
            "column_name": sql.literal(name),
            **_summary_stats_sql(value_sql),
            "quartiles": approx_quantiles_sql(value_sql, QUARTILES),
        }
        for name, value_sql in zip(columns, map(sql.finite, columns))
    ]
    return _select_report_columns(aggregate_rows(df, row_specs, by), by).filter("n > 0")


def iqr_outliers(
    df: DataFrame, columns: Sequence[str], exact: bool = True, tolerance: float = 1e-9
) -> DataFrame:
    """Count each column's values more than 1.5 interquartile ranges below Q1 or above Q3.

    Values within ``tolerance`` of a fence count as inliers, so rounding errors cannot create outliers.
    """
    quartiles = (exact_quantiles if exact else approx_quantiles)(
        df, columns, (0.25, 0.75)
    )

    def build_aggregates(name: str) -> dict[str, str]:
        value_sql, (q1, q3) = sql.finite(name), map(sql.double, quartiles[name])
        margin = f"{sql.double(IQR_MULTIPLIER)} * ({q3} - {q1})"
        tolerance_sql = sql.double(tolerance)
        lower = f"({q1} - {margin})"
        upper = f"({q3} + {margin})"
        return {
            "column_name": sql.literal(name),
            "n": f"count({value_sql})",
            "q1": q1,
            "q3": q3,
            "lower_fence": lower,
            "upper_fence": upper,
            "outliers": f"count_if({value_sql} < {lower} - {tolerance_sql} OR {value_sql} > {upper} + {tolerance_sql})",
        }

    return aggregate_rows(df, map(build_aggregates, columns))


def _unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], only: set[int] | None = None
) -> DataFrame:
    """Unpivot to one row per finite ``value``, with its column index as ``group_no``."""
    pairs = [
        f"{index}, {sql.finite(name)}"
        for index, name in enumerate(columns)
        if only is None or index in only
    ]
    return df.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (group_no, value)"
    ).filter("value IS NOT NULL")


def _buckets_at_quantiles(
    values_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Find the histogram buckets containing the floor and ceiling ranks of each quantile."""
    group_window = Window.partitionBy("group_no")
    positions = [f"{sql.double(p)} * (n - 1)" for p in probabilities]
    ranks = ", ".join(
        f"floor({position}) + 1, ceil({position}) + 1" for position in positions
    )
    return (
        values_df.groupBy("group_no", F.expr(_BUCKET_SQL).alias("bucket"))
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns(
            {
                "n": F.sum("size").over(group_window),
                "reached": F.sum("size").over(group_window.orderBy("bucket")),
            }
        )
        .withColumn("rank", F.expr(f"explode(array_distinct(array({ranks})))"))
        .filter("rank > reached - size AND rank <= reached")
    )


def _summary_stats_sql(value_sql: str) -> dict[str, str]:
    return {
        "n": f"count({value_sql})",
        "mean": f"avg({value_sql})",
        "std": f"if(count({value_sql}) > 1 AND min({value_sql}) = max({value_sql}), 0D, stddev_samp({value_sql}))",
        "min_value": f"min({value_sql})",
        "max_value": f"max({value_sql})",
    }


def _select_report_columns(stats_df: DataFrame, by: Sequence[str]) -> DataFrame:
    quartiles = [
        F.col("quartiles")[i].alias(name)
        for i, name in enumerate(("q1", "median", "q3"))
    ]
    return stats_df.select(
        *map(column, by),
        "column_name",
        "n",
        "mean",
        "std",
        "min_value",
        *quartiles,
        "max_value",
    )
