"""Retail transaction schema and the preprocessing steps from raw rows to feature vectors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType

from tabwright.features.encoding import FeatureEncoder, slot_column
from tabwright.features.imputers import MedianImputer, ModeImputer
from tabwright.features.preparation import FeatureRoles, build_preprocessor
from tabwright.functions import sql
from tabwright.functions.dates import (
    ISO_DATE,
    as_date,
    extract_date_parts,
    detect_date_format,
)
from tabwright.operators import sampling
from tabwright.operators.profile import aggregate_rows
from tabwright.operators.quantiles import approx_quantiles_sql
from tabwright.operators.validation import require_columns
from tabwright.runtime.storage import unique_folder_path
from tabwright.runtime.threads import parallel_map
from tabwright.sources.sinks import write_feature_matrix
from tabwright.sources.tables import read_table

TABLE = "retail_transactions"
KEY = "row_id"
DATE = "purchase_date"

# Transaction columns grouped by role, each group in input order.
IDENTIFIERS = ("transaction_id", "customer_id")
CATEGORICAL = ("gender", "city", "customer_segment", "product_id")
STORED_NUMERIC_TYPES = {
    "original_price": "double",
    "discount_pct": "double",
    "final_price": "double",
    "quantity": "int",
    "purchase_amount": "double",
    "purchase_hour": "int",
    "is_weekend": "int",
    "is_black_friday": "int",
}
CALENDAR = ("purchase_month", "purchase_day", "purchase_dayofweek")
TARGET_DESCRIPTIONS = {
    "product_category": "the category of the product",
    "payment_method": "how the purchase was paid",
    "age_group": "the customer's age group",
}

TARGETS = tuple(TARGET_DESCRIPTIONS)
STORED_NUMERIC = tuple(STORED_NUMERIC_TYPES)
ROLES = FeatureRoles(numeric=(*STORED_NUMERIC, *CALENDAR), categorical=CATEGORICAL)
FEATURES = (*CATEGORICAL, *ROLES.numeric)
REQUIRED = (DATE, *CATEGORICAL, *STORED_NUMERIC, *TARGETS)
COLUMN_TYPES = {
    name: STORED_NUMERIC_TYPES.get(name, "string") for name in (*IDENTIFIERS, *REQUIRED)
}

VALIDATION_FRACTION = 0.1

# Only ISO dates are parsed by default, although the shops are known to use all four formats.
STRICT_DATE_FORMATS = (ISO_DATE,)
SHOP_DATE_FORMATS = (ISO_DATE, "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy", "yyyyMMdd")


def with_calendar_features(
    transactions: DataFrame, date_formats: Sequence[str] = STRICT_DATE_FORMATS
) -> DataFrame:
    """Add the three calendar features from a date, timestamp or string in ``date_formats``; null otherwise."""
    parsed = transactions.withColumn(
        "_date", as_date(F.col(DATE), transactions.schema[DATE].dataType, date_formats)
    )
    return parsed.withColumns(extract_date_parts(F.col("_date"), "purchase")).drop(
        "_date"
    )


def build_training_table(
    transactions: DataFrame, date_formats: Sequence[str] = STRICT_DATE_FORMATS
) -> DataFrame:
    """Select the key (if present), the 15 features and the targets, replacing NaN with null."""
    require_columns(transactions.columns, REQUIRED)
    df = with_calendar_features(transactions, date_formats)
    output_cols = [name for name in (KEY, *FEATURES, *TARGETS) if name in df.columns]
    return df.selectExpr(
        *[f"{sql.nan_as_null(df.schema[name])} AS {name}" for name in output_cols]
    )


def retail_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, replacing the date with calendar features and dropping identifiers."""
    return build_training_table(read_table(spark, data_dir, TABLE))


def retail_date_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates in any shop format and return the calendar features, with the matched format as ``layout``."""
    transactions = read_table(spark, data_dir, TABLE)
    is_text = not isinstance(transactions.schema[DATE].dataType, DatetimeType)
    date_format = F.when(
        F.lit(is_text),
        detect_date_format(F.col(DATE).cast("string"), SHOP_DATE_FORMATS),
    )
    return with_calendar_features(transactions, SHOP_DATE_FORMATS).select(
        KEY, date_format.alias("layout"), *CALENDAR
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the stored numeric columns with exact training medians and save the imputer for reuse."""
    transactions = read_table(spark, data_dir, TABLE)
    imputer = MedianImputer(inputCols=STORED_NUMERIC).fit(
        _filter_labelled(transactions, "product_category")
    )
    imputer.save(unique_folder_path(spark, "retail-medians"))
    return imputer.transform(transactions).select(KEY, *STORED_NUMERIC)


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median fill values from each target's training rows in a single pass."""

    def build_median_exprs(target: str, feature: str) -> dict[str, str]:
        value = f"nvl2({target}, {sql.finite(feature)}, NULL)"
        return {
            "target": sql.literal(target),
            "feature": sql.literal(feature),
            "n": f"count({value})",
            "missing": f"count({target}) - count({value})",
            "fill_value": f"{approx_quantiles_sql(value, [0.5])}[0]",
        }

    df = with_calendar_features(read_table(spark, data_dir, TABLE, spread=True))
    return aggregate_rows(
        df,
        (
            build_median_exprs(target, feature)
            for target in TARGETS
            for feature in ROLES.numeric
        ),
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the categorical columns with training modes and save the imputer for reuse."""
    transactions = read_table(spark, data_dir, TABLE)
    imputer = ModeImputer(inputCols=CATEGORICAL).fit(
        _filter_labelled(transactions, "product_category")
    )
    imputer.save(unique_folder_path(spark, "retail-modes"))
    return imputer.transform(transactions).select(KEY, *CATEGORICAL)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category to its one-hot slot (null if unseen) and save the vocabulary for reuse."""
    transactions = read_table(spark, data_dir, TABLE)
    training = _filter_labelled(transactions, "product_category")
    encoder = FeatureEncoder(categoricalCols=CATEGORICAL, outputCol=None).fit(training)
    encoder.save(unique_folder_path(spark, "retail-vocabulary"))
    width = F.lit(encoder.settings.width).alias("width")
    return encoder.transform(transactions).select(
        KEY, *map(slot_column, CATEGORICAL), width
    )


def retail_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the imputed, standardised and one-hot encoded features for predicting payment method."""
    df = retail_prepare(spark, data_dir)
    preprocessor = build_preprocessor(ROLES, fill=True).fit(
        _filter_labelled(df, "payment_method")
    )
    output_cols = [KEY, *ROLES.numeric, *map(slot_column, CATEGORICAL)]
    return write_feature_matrix(
        preprocessor, df, output_cols, unique_folder_path(spark, "retail-features")
    ).drop("features")


def multi_target_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stratified train/test split per target, holding out a validation set from the training rows."""
    transactions = read_table(spark, data_dir, TABLE)

    def assign_split(target: str) -> Column:
        split = sampling.stratified_split(
            transactions, target, KEY, validation_share=VALIDATION_FRACTION
        )
        return F.struct(
            F.lit(target).alias("target"),
            F.col(target).alias("label"),
            split.side.alias("side"),
            F.lit(split.rows(sampling.TEST)).cast("bigint").alias("test_rows"),
            F.lit(split.rows(sampling.VALIDATION))
            .cast("bigint")
            .alias("validation_rows"),
        )

    return transactions.select(
        KEY, F.inline(F.array(*parallel_map(spark, assign_split, TARGETS)))
    )


def _filter_labelled(transactions: DataFrame, target: str) -> DataFrame:
    return transactions.filter(F.col(target).isNotNull())
