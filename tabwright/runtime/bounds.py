"""Size checks for data that is collected to the driver or broadcast."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from tabwright.errors import SizeLimitError
from tabwright.functions.sql import quote_identifier

BROADCAST_BYTES = 128 << 20
MAX_CLASSES = 2_000
MAX_REPORT_ROWS = 100_000
ROWS_PER_TASK = 1_000_000


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``, raising ``SizeLimitError`` rather than truncating if they exceed ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitError(
            f"Expected at most {limit} {description}, but there are more."
        )
    return rows


def row_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of a flat row in a broadcast hash table."""
    size_exprs = [f"{32 + 8 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(
                f"coalesce(octet_length({quote_identifier(field.name)}), 0)"
            )
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(
                f"8 * coalesce(array_size({quote_identifier(field.name)}), 0)"
            )
    return F.expr(" + ".join(size_exprs))


def fits_broadcast(size_in_bytes: int) -> bool:
    return size_in_bytes <= BROADCAST_BYTES


def measure_size_bytes(df: DataFrame) -> int:
    """Compute the broadcast size of ``df`` by scanning its rows rather than relying on plan estimates."""
    return df.agg(F.sum(row_bytes(df.schema))).first()[0] or 0


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without launching a task."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a partition count for compute-heavy work whose small partitions AQE would otherwise coalesce."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))
