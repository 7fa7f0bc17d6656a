"""Validation, feature preprocessing, train/test splitting and oversampling for the wine samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.features.encoding import slot_column
from tabwright.features.preparation import FeatureRoles, build_preprocessor
from tabwright.features.scaling import Standardiser
from tabwright.functions.values import map_lookup
from tabwright.operators import sampling
from tabwright.operators.profile import class_counts
from tabwright.operators.ranking import numbered
from tabwright.operators.smote import synthetic_rows
from tabwright.operators.validation import row_is_valid
from tabwright.runtime.storage import unique_folder_path
from tabwright.sources.sinks import write_feature_matrix
from tabwright.sources.tables import read_table

TABLE = "wine_samples"
KEY = "sample_id"
LABEL = "quality"


def infer_feature_roles(samples: DataFrame) -> FeatureRoles:
    """Infer feature roles from the column types, excluding the key and label."""
    return FeatureRoles.from_types(samples.schema, ignore=(KEY, LABEL))


def filter_valid_samples(samples: DataFrame) -> DataFrame:
    """Return the labelled samples whose numeric features are all finite."""
    return samples.filter(
        F.col(LABEL).isNotNull()
        & row_is_valid([], infer_feature_roles(samples).numeric)
    )


def drop_singleton_grades(samples: DataFrame) -> tuple[DataFrame, dict]:
    """Drop grades with fewer than two samples; return the remaining samples and their counts per grade."""
    grade_counts = class_counts(samples, LABEL, least_rows=2)
    return samples.filter(F.col(LABEL).isin(list(grade_counts))), grade_counts


def wine_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise and one-hot encode all samples with a preprocessor fitted on the labelled ones."""
    samples = read_table(spark, data_dir, TABLE)
    roles = infer_feature_roles(samples)
    preprocessor = build_preprocessor(roles).fit(
        samples.filter(F.col(LABEL).isNotNull())
    )
    output_cols = [KEY, *roles.numeric, *map(slot_column, roles.categorical)]
    return write_feature_matrix(
        preprocessor, samples, output_cols, unique_folder_path(spark, "wine-features")
    ).drop("features")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign samples to a deterministic 75/25 stratified split, including exact train and test counts per grade."""
    samples = read_table(spark, data_dir, TABLE)
    split = sampling.stratified_split(samples, LABEL, KEY)
    count_cols = [
        map_lookup(F.col(LABEL), split.quotas[split_name], "bigint").alias(
            f"class_{split_name}_rows"
        )
        for split_name in (sampling.TRAIN, sampling.TEST)
    ]
    return samples.select(KEY, LABEL, split.side.alias("side"), *count_cols)


def smote_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample each grade to the majority class size with SMOTE, numbering original rows before synthetic ones."""
    valid_df, grade_counts = drop_singleton_grades(
        filter_valid_samples(read_table(spark, data_dir, TABLE))
    )
    numeric_cols = list(infer_feature_roles(valid_df).numeric)
    stddevs = Standardiser(inputCols=numeric_cols).fit(valid_df).settings.spreads
    synthetic_df = synthetic_rows(
        valid_df, LABEL, KEY, numeric_cols, units=stddevs
    ).withColumn(
        "row_no", F.col("row_no") + map_lookup(F.col(LABEL), grade_counts, "bigint")
    )
    original_df = valid_df.select(
        LABEL, KEY, *[F.col(name).cast("double") for name in numeric_cols]
    )
    original_df = numbered(
        original_df,
        [LABEL],
        [KEY],
        "row_no",
        largest_group=max(grade_counts.values(), default=0),
    )
    return original_df.unionByName(synthetic_df, allowMissingColumns=True).select(
        LABEL, "row_no", KEY, "base_id", "neighbour_id", "gap", *numeric_cols
    )
