"""Ingest raw CSV exports into typed training tables for the three workflows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.plans.retail import transactions
from tabwright.plans.risk import records
from tabwright.plans.wine import samples
from tabwright.runtime.storage import materialise, unique_folder_path
from tabwright.runtime.threads import run_concurrently
from tabwright.sources import exports
from tabwright.sources.csv_files import CSV_SUFFIX, read_csv
from tabwright.sources.sinks import write_table
from tabwright.sources.tables import read_table

REQUIRED_COLUMNS = {
    "risk": tuple(records.COLUMN_TYPES),
    "wine": (samples.LABEL,),
    "retail": transactions.REQUIRED,
}

# Wine export schema. Every measurement is a double, even if its first values are whole numbers.
WINE_COLUMN_TYPES = {
    "fixed_acidity": "double",
    "volatile_acidity": "double",
    "citric_acid": "double",
    "residual_sugar": "double",
    "chlorides": "double",
    "free_sulfur_dioxide": "double",
    "total_sulfur_dioxide": "double",
    "density": "double",
    "ph": "double",
    "sulphates": "double",
    "alcohol": "double",
    "wine_type": "string",
    "oak_aged": "boolean",
    "quality": "int",
}


def ingest_clinical(files: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """Write parsed rows to ``accepted`` and malformed lines, with raw text and error, to ``quarantine``."""
    parsed = materialise(
        exports.parse_lines(files, lines, records.COLUMN_TYPES).withColumn(
            "line_text", F.when(F.col("error").isNotNull(), F.col("line_text"))
        )
    )
    run_concurrently(
        files.sparkSession,
        lambda: write_table(
            parsed.filter("error IS NULL").drop("line_text", "error"),
            f"{output_dir}/accepted",
        ),
        lambda: write_table(
            parsed.filter("error IS NOT NULL").drop(*records.COLUMN_TYPES),
            f"{output_dir}/quarantine",
        ),
    )
    return parsed.drop("line_text")


def clinical_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the clinical CSV files by header name, returning typed values or an error for each line."""
    files, lines = _read_archive(spark, data_dir)
    clinical_files = _filter_csv_files(files).filter("folder = 'clinic'")
    return ingest_clinical(
        clinical_files, lines, unique_folder_path(spark, "clinical-ingest")
    )


def wine_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore ``cellar/samples.csv`` from the archive and read it with the wine schema."""
    path = _restore_file(spark, data_dir, "cellar", "samples.csv")
    return read_csv(
        spark,
        path,
        unique_folder_path(spark, "overfull-lines"),
        WINE_COLUMN_TYPES,
        [samples.LABEL],
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``cellar/samples.csv`` with schema inference, numbering rows in file order."""
    path = _restore_file(spark, data_dir, "cellar", "samples.csv")
    return read_csv(
        spark, path, unique_folder_path(spark, "overfull-lines"), key="row_no"
    )


def retail_csv_fallback_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``shop/transactions.csv``, falling back to the first CSV file by name in ``download``."""
    is_preferred = F.expr("folder = 'shop' AND file_name = 'transactions.csv'")
    candidates = _filter_csv_files(_read_archive(spark, data_dir)[0]).filter(
        is_preferred | (F.col("folder") == "download")
    )
    selected = candidates.orderBy(is_preferred.desc(), "file_name").first()
    if selected is None:
        raise FileNotFoundError(
            "The archive has neither shop/transactions.csv nor a CSV file in download."
        )
    path = _restore_file(spark, data_dir, selected.folder, selected.file_name)
    df = read_csv(
        spark,
        path,
        unique_folder_path(spark, "overfull-lines"),
        transactions.COLUMN_TYPES,
    )
    return df.select(
        F.lit(f"{selected.folder}/{selected.file_name}").alias("source_file"), "*"
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and role of every column in each CSV file from all of the file's lines."""
    files, lines = _read_archive(spark, data_dir)
    return exports.column_types(_filter_csv_files(files), lines)


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw file's header for every workflow and report any missing required columns."""
    return exports.check_headers(*_read_archive(spark, data_dir), REQUIRED_COLUMNS)


def _read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "csv_files"), read_table(
        spark, data_dir, "csv_lines"
    )


def _restore_file(
    spark: SparkSession, data_dir: str, folder: str, file_name: str
) -> str:
    """Restore one archived file to a new folder and return its path."""
    (files, lines), root = _read_archive(spark, data_dir), unique_folder_path(
        spark, "restored-files"
    )
    exports.restore_files(
        files.filter((F.col("folder") == folder) & (F.col("file_name") == file_name)),
        lines,
        root,
    )
    return f"{root}/{folder}/{file_name}"


def _filter_csv_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("file_name").endswith(CSV_SUFFIX))
