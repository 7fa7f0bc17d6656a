"""Schema, row validation and pre-training data quality checks for the clinical records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.features.preparation import FeatureRoles
from tabwright.features.scaling import Standardiser
from tabwright.operators import neighbours, profile, validation
from tabwright.runtime.storage import materialise, unique_folder_path
from tabwright.sources.tables import read_table

TABLE = "clinical_records"
KEY = "record_id"
LABEL = "death_event"

# The twelve features in order, then the label.
COLUMN_TYPES = {
    "age": "double",
    "anaemia": "int",
    "creatinine_phosphokinase": "int",
    "diabetes": "int",
    "ejection_fraction": "int",
    "high_blood_pressure": "int",
    "platelets": "double",
    "serum_creatinine": "double",
    "serum_sodium": "int",
    "sex": "int",
    "smoking": "int",
    "followup_days": "int",
    LABEL: "int",
}
FEATURES = tuple(name for name in COLUMN_TYPES if name != LABEL)
FLAGS = ("anaemia", "diabetes", "high_blood_pressure", "sex", "smoking")
ROLES = FeatureRoles(numeric=FEATURES, flags=FLAGS)

# Alternative column names used in clinical exports, mapped to their canonical names.
ALIASES = {"time": "followup_days", "DEATH_EVENT": LABEL}

# Target recall for approximate nearest neighbour search, with a margin above the documented 90% minimum.
APPROXIMATE_RECALL = 0.95


def record_error() -> Column:
    """Return a record's validation error, or null if valid. Outliers are valid because they matter clinically."""
    label_error = F.when(~validation.row_is_valid([LABEL], []), "label")
    return F.coalesce(validation.row_error(FLAGS, ROLES.continuous), label_error)


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records whose continuous features are finite and whose flags and label are 0 or 1."""
    return records.filter(
        validation.row_is_valid([*FLAGS, LABEL], ROLES.continuous)
    ).select(KEY, *FEATURES, LABEL)


def load_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records and materialise them, since training scans them repeatedly."""
    return materialise(
        filter_valid_records(read_table(spark, data_dir, TABLE, spread=True))
    )


def validate_binary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record's five binary flags, reporting the first that is not 0 or 1."""
    validated_df = validation.check_flags(read_table(spark, data_dir, TABLE), FLAGS)
    return validated_df.select(KEY, "accepted", "bad_column", "bad_value")


def binary_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each flag column contains both 0 and 1 and no other values, as training requires."""
    return validation.flag_integrity(read_table(spark, data_dir, TABLE), FLAGS)


def imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class imbalance ratio of survivors to deaths, to decide whether to rebalance."""
    return profile.imbalance_ratio(read_table(spark, data_dir, TABLE), LABEL)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the labelled records, save it for reuse and standardise all records."""
    records = read_table(spark, data_dir, TABLE)
    scaler = Standardiser(inputCols=ROLES.continuous).fit(
        records.filter(F.col(LABEL).isin(0, 1))
    )
    scaler.save(unique_folder_path(spark, "clinical-scaling"))
    return scaler.transform(records).select(KEY, *FEATURES)


def class_neighbours(
    spark: SparkSession, data_dir: str, recall: float = 1.0
) -> DataFrame:
    """Find each valid record's five nearest neighbours in the same class, using standardised features."""
    records = load_valid_records(spark, data_dir)
    scaled_df = Standardiser(inputCols=ROLES.continuous).fit(records).transform(records)
    return neighbours.class_neighbours(scaled_df, LABEL, KEY, FEATURES, recall=recall)


def class_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per record, with at least 90% recall and far fewer comparisons."""
    return class_neighbours(spark, data_dir, APPROXIMATE_RECALL)
