"""Data profiling: row counts, missing values, class distributions and distinct values."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabwright.functions import sql
from tabwright.functions.values import column
from tabwright.operators.ranking import numbered, running_totals
from tabwright.runtime import bounds

TOTAL = "(total)"

# 2 ** 14 HyperLogLog buckets give a standard error of 0.8%.
_SKETCH_BITS = 14


def aggregate_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute multiple rows per group in one pass. Each row spec maps column names to SQL aggregates."""
    aggregated_df = df.groupBy(*map(column, by)).agg(
        F.expr(f"array({', '.join(map(sql.struct, row_specs))}) AS _rows")
    )
    return aggregated_df.select(*map(column, by), F.inline_outer("_rows"))


def overview(
    df: DataFrame, features: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Return one row with the table's shape and its counts of null or NaN feature and label values."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(features)).alias("n_features"),
        F.lit(len(labels)).alias("n_labels"),
        F.expr(_missing_count_sql(df, features)).alias("missing_features"),
        F.expr(_missing_count_sql(df, labels)).alias("missing_labels"),
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Count null or NaN values per column and append a ``(total)`` row."""
    column_sets = {**{name: [name] for name in df.columns}, TOTAL: df.columns}
    return aggregate_rows(
        df,
        (
            {
                "column_name": sql.literal(name),
                "missing": _missing_count_sql(df, columns),
            }
            for name, columns in column_sets.items()
        ),
    )


def class_counts(df: DataFrame, label: str, least_rows: int = 1) -> dict:
    """Return row counts for non-null labels with at least ``least_rows`` rows, sorted by label."""
    counts_df = (
        df.groupBy(F.expr(sql.nan_as_null(df.schema[label])).alias("label"))
        .count()
        .dropna()
    )
    eligible_df = counts_df.filter(F.col("count") >= least_rows)
    count_rows = bounds.collect_bounded(
        eligible_df, bounds.MAX_CLASSES, f"classes in {label}"
    )
    return dict(sorted(count_rows))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` per ``column_name`` and ``value`` (cast to string, including null) in one scan."""
    stack_args = ", ".join(
        f"{sql.literal(name)}, string({sql.nan_as_null(df.schema[name])})"
        for name in columns
    )
    return (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, value)")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )


def class_distribution(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return each target's labels with their sort index, count and percentage of all rows, including unlabelled."""
    order_by = [F.isnull("value"), _numeric_sort_key(df, targets), "value"]
    measures = {"position": F.lit(1), "reached": F.col("n_rows")}
    return (
        running_totals(value_counts(df, targets), ["column_name"], order_by, measures)
        .filter("value IS NOT NULL")
        .select(
            F.col("column_name").alias("target"),
            F.col("value").alias("label"),
            (F.col("position") - 1).cast("int").alias("label_index"),
            "n_rows",
            (F.col("n_rows") * 100.0 / F.col("reached_total")).alias("percent"),
        )
    )


def balanced_weights(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Compute sample weights that give every class of a target the same total weight."""
    class_counts_df = value_counts(df, targets).filter("value IS NOT NULL")
    mean_counts_df = class_counts_df.groupBy("column_name").agg(
        F.avg("n_rows").alias("mean_class_rows")
    )
    return class_counts_df.join(F.broadcast(mean_counts_df), "column_name").select(
        F.col("column_name").alias("target"),
        F.col("value").alias("label"),
        F.col("n_rows").alias("class_rows"),
        (F.col("mean_class_rows") / F.col("n_rows")).alias("weight"),
    )


def imbalance_ratio(df: DataFrame, label: str) -> DataFrame:
    """Return one row with the counts, percentages and ratio of negative (0) to positive (1) labels."""
    counts_df = df.agg(
        F.count("*").alias("n_rows"),
        F.count_if(column(label) == 0).alias("negatives"),
        F.count_if(column(label) == 1).alias("positives"),
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(100D * negatives, n_rows) AS negative_percent",
        "try_divide(100D * positives, n_rows) AS positive_percent",
        "try_divide(negatives, positives) AS ratio",
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's distinct values from 0, sorting numbers numerically and strings by code point."""
    values_df = (
        value_counts(df, columns)
        .filter("value IS NOT NULL")
        .select("column_name", "value", _numeric_sort_key(df, columns).alias("number"))
    )
    return numbered(
        values_df, ["column_name"], ["number", "value"], "value_index", start=0
    ).drop("number")


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and approximate distinct count without a large shuffle."""

    def build_aggregates(name: str) -> dict[str, str]:
        # Hash the values first because the sketch skips empty strings, which must be counted here.
        hash_sql = f"nvl2({sql.quote_identifier(name)}, xxhash64({sql.quote_identifier(name)}), NULL)"
        return {
            "column_name": sql.literal(name),
            "filled": f"count({sql.quote_identifier(name)})",
            "distinct_estimate": f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {_SKETCH_BITS}))",
        }

    return aggregate_rows(df, map(build_aggregates, columns))


def _missing_count_sql(df: DataFrame, columns: Sequence[str]) -> str:
    return f"count(*) * {len(columns)}" + "".join(
        f" - count({sql.nan_as_null(df.schema[name])})" for name in columns
    )


def _numeric_sort_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a key that sorts the numeric columns in ``value_counts`` output numerically (9 before 10)."""
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    return F.when(
        F.col("column_name").isin(numeric_cols), F.col("value").try_cast("double")
    )
