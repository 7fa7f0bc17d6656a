"""Read job input from a DataFrame, a Parquet table or a CSV file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.validation import require_columns
from tabwright.runtime import storage
from tabwright.sources.csv_files import CSV_SUFFIX, read_csv

# Below this many bytes per core, a table may have too few row groups to keep the cores busy.
_BYTES_PER_CORE = 16 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table by name. Set ``spread`` to repartition a small table across all cores for expensive per-row work."""
    path = table_path(data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if spread and storage.stored_bytes(spark, path) < num_cores * _BYTES_PER_CORE:
        return df.repartition(num_cores, df.columns[0])
    return df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    return spark.read.parquet(path)


def read_input(
    spark: SparkSession,
    source: DataFrame | str,
    key_col: str,
    required_cols: Sequence[str],
    quarantine_path: str,
    types: Mapping[str, str] | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a training table, check for ``required_cols`` and add a surrogate key if ``key_col`` is missing.

    Paths ending in ``.csv`` are parsed once with ``read_csv`` and checkpointed. Other paths are read as Parquet.
    """
    if not isinstance(source, DataFrame):
        if source.endswith(CSV_SUFFIX):
            return storage.materialise(
                read_csv(
                    spark,
                    source,
                    quarantine_path,
                    types,
                    required_cols,
                    key_col,
                    aliases,
                )
            )
        source = read_parquet(spark, source)
    df = source.withColumnsRenamed(dict(aliases or {}))
    require_columns(df.columns, required_cols)
    if key_col in df.columns:
        return df
    return storage.materialise(
        df.select(F.monotonically_increasing_id().alias(key_col), "*")
    )
