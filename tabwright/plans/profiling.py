"""Profile the three training tables before model fitting."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators import profile, quantiles, sampling
from tabwright.plans.retail import transactions
from tabwright.plans.risk import records
from tabwright.plans.risk.training import NUM_FOLDS as CLINICAL_FOLDS
from tabwright.plans.wine import samples
from tabwright.runtime.threads import parallel_map, run_concurrently
from tabwright.sources.tables import read_table
from tabwright.tuning.comparison import FOLDS as WINE_FOLDS

TARGETS_BY_TABLE = {
    records.TABLE: (records.LABEL,),
    samples.TABLE: (samples.LABEL,),
    transactions.TABLE: transactions.TARGETS,
}


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's dimensions and its counts of missing feature and label values."""
    wine = read_table(spark, data_dir, samples.TABLE)
    inputs = {
        records.TABLE: (read_table(spark, data_dir, records.TABLE), records.FEATURES),
        samples.TABLE: (wine, samples.infer_feature_roles(wine).columns),
        transactions.TABLE: (
            transactions.retail_prepare(spark, data_dir),
            transactions.FEATURES,
        ),
    }
    return _union_by_name(
        _with_table_name(profile.overview(*inputs[name], labels), name)
        for name, labels in TARGETS_BY_TABLE.items()
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or NaN values in every stored column, with a total per table."""
    tables = {name: read_table(spark, data_dir, name) for name in TARGETS_BY_TABLE}
    return _union_by_name(
        _with_table_name(profile.missing_counts(df), name)
        for name, df in tables.items()
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and percentages for each target's classes, indexed in label order."""
    return _profile_tables(
        spark, data_dir, profile.class_distribution, TARGETS_BY_TABLE
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the wine and retail classifiers."""
    targets = {
        name: TARGETS_BY_TABLE[name] for name in (samples.TABLE, transactions.TABLE)
    }
    return _profile_tables(spark, data_dir, profile.balanced_weights, targets)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct clinical flag and retail category values to reveal invalid codes and misspellings."""
    columns = {
        records.TABLE: records.FLAGS,
        transactions.TABLE: transactions.CATEGORICAL,
    }
    return _profile_tables(spark, data_dir, profile.distinct_values, columns)


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each retail string column to size its encoding before training."""
    df = read_table(spark, data_dir, transactions.TABLE)
    return profile.approx_distinct_counts(
        df, [name for name, dtype in df.dtypes if dtype == "string"]
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics and quartiles for continuous clinical and stored numeric retail columns."""
    columns = {
        records.TABLE: records.ROLES.continuous,
        transactions.TABLE: transactions.STORED_NUMERIC,
    }
    return _profile_tables(spark, data_dir, quantiles.describe, columns)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored numeric retail columns overall and per product, with approximate quartiles."""
    df = read_table(spark, data_dir, transactions.TABLE, spread=True)
    overall = quantiles.describe_approx(df, transactions.STORED_NUMERIC)
    by_product = quantiles.describe_approx(
        df.dropna(subset="product_id"), transactions.STORED_NUMERIC, ["product_id"]
    )
    return overall.selectExpr("'all' AS scope", "'' AS product_id", "*").union(
        by_product.selectExpr("'product'", "*")
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IQR outliers for each continuous clinical feature that has any. No records are removed."""
    outlier_counts = quantiles.iqr_outliers(
        read_table(spark, data_dir, records.TABLE), records.ROLES.continuous
    )
    return outlier_counts.filter("outliers > 0").drop("n")


def iqr_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values strictly outside the approximate IQR fences in each stored numeric retail column."""
    df = read_table(spark, data_dir, transactions.TABLE)
    return quantiles.iqr_outliers(
        df, transactions.STORED_NUMERIC, exact=False, tolerance=0
    ).filter("n > 0")


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled clinical record and wine sample to a stratified cross-validation fold."""

    def assign_folds(
        table: str, key: str, label: str, label_predicate: str, num_folds: int
    ) -> DataFrame:
        labelled = read_table(spark, data_dir, table).filter(
            f"{label} {label_predicate}"
        )
        fold_no = sampling.stratified_folds(labelled, label, key, num_folds)
        return _with_table_name(
            labelled.select(key, label, fold_no).toDF("source_id", "label", "fold_no"),
            table,
        )

    clinical_task = partial(
        assign_folds,
        records.TABLE,
        records.KEY,
        records.LABEL,
        "IN (0, 1)",
        CLINICAL_FOLDS,
    )
    wine_task = partial(
        assign_folds,
        samples.TABLE,
        samples.KEY,
        samples.LABEL,
        "IS NOT NULL",
        WINE_FOLDS,
    )
    return _union_by_name(run_concurrently(spark, clinical_task, wine_task))


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    profiler: Callable[[DataFrame, Sequence[str]], DataFrame],
    columns: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Run ``profiler`` on the given columns of each table in parallel and union the results."""
    return _union_by_name(
        parallel_map(
            spark,
            lambda name: profiler(read_table(spark, data_dir, name), columns[name]),
            columns,
        )
    )


def _with_table_name(df: DataFrame, table_name: str) -> DataFrame:
    return df.select(F.lit(table_name).alias("table_name"), "*")


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
