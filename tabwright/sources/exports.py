"""Parse, validate and restore CSV exports that are archived as two tables.

``files_df`` has each file's ``file_id``, ``folder``, ``file_name`` and ``header_text``. ``lines_df`` has
the lines after the header: ``line_id`` in file order, ``file_id`` and ``line_text``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabwright.functions import sql
from tabwright.functions.csv_fields import is_filled, split_fields, typed_value
from tabwright.operators.joins import lookup_join
from tabwright.runtime import bounds
from tabwright.runtime.threads import parallel_map
from tabwright.sources.csv_files import inferred_types


def parse_lines(
    files_df: DataFrame, lines_df: DataFrame, types: Mapping[str, str]
) -> DataFrame:
    """Parse non-empty lines into typed columns, matched by name against each file's header.

    ``error`` holds the first failed check: ``header`` (the file is missing a column), ``too_many_fields``
    or ``number:<first column that fails to cast>``. All parsed values are null for rows with an error.
    """
    positions_expr = (
        f"transform({sql.array(types)}, name -> int(array_position(names, name)) - 1)"
    )
    headers_df = files_df.withColumn("names", _header_names()).selectExpr(
        "file_id", "file_name", "size(names) AS columns", f"{positions_expr} AS places"
    )
    passthrough_cols = ["line_id", "file_name", "line_text"]
    schema_checks = [
        ("header", "array_contains(places, -1)"),
        ("too_many_fields", "size(fields) > columns"),
    ]
    cast_checks = [
        (f"number:{name}", f"_value{i} IS NULL AND {is_filled(f'texts[{i}]')}")
        for i, name in enumerate(types)
    ]
    return (
        _split_file_lines(headers_df, lines_df)
        .selectExpr("*", "transform(places, place -> get(fields, place)) AS texts")
        .selectExpr(
            "*",
            *[
                f"{typed_value(f'texts[{i}]', dtype)} AS _value{i}"
                for i, dtype in enumerate(types.values())
            ],
        )
        .selectExpr("*", f"{sql.first_failure(schema_checks + cast_checks)} AS error")
        .selectExpr(
            *passthrough_cols,
            "error",
            *[f"if(error IS NULL, _value{i}, NULL)" for i in range(len(types))],
        )
        .toDF(*passthrough_cols, "error", *types)
    )


def column_types(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Infer each header column's narrowest type and its role, ignoring lines with too many fields."""
    headers_df = files_df.select("file_id", F.size(_header_names()).alias("columns"))
    types_df = inferred_types(
        _split_file_lines(headers_df, lines_df).filter("size(fields) <= columns"),
        by=["file_id"],
    )
    return (
        files_df.select(
            "file_id", F.posexplode(_header_names()).alias("position", "column_name")
        )
        .join(types_df, ["file_id", "position"], "left")
        .selectExpr(
            "file_id",
            "position + 1 AS column_no",
            "column_name",
            "coalesce(filled, 0) AS filled",
            "coalesce(inferred_type, 'empty') AS inferred_type",
            "CASE WHEN inferred_type IN ('bigint', 'double') THEN 'numeric'"
            " WHEN inferred_type IS NOT NULL THEN 'categorical' END AS column_role",
        )
    )


def check_headers(
    files_df: DataFrame, lines_df: DataFrame, required_cols: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report the missing required columns for each file and ``workflow``."""
    requirements = [
        F.struct(
            F.lit(workflow).alias("workflow"), F.lit(sorted(names)).alias("required")
        )
        for workflow, names in required_cols.items()
    ]
    missing_cols = F.array_except("required", _header_names())
    return (
        files_df.join(
            lines_df.filter("line_text != ''").groupBy("file_id").count(),
            "file_id",
            "left",
        )
        .select("*", F.inline(F.array(*requirements)))
        .select(
            "file_id",
            "workflow",
            (F.size(missing_cols) == 0).alias("accepted"),
            F.size(missing_cols).alias("missing_count"),
            F.array_join(missing_cols, ",").alias("missing_columns"),
            F.coalesce("count", F.lit(0)).alias("data_lines"),
        )
    )


def restore_files(files_df: DataFrame, lines_df: DataFrame, output_dir: str) -> None:
    """Restore each file to ``<output_dir>/<folder>/<file_name>`` as part files, so tasks can write in parallel."""
    spark = files_df.sparkSession
    line_stats_df = lines_df.groupBy("file_id").agg(
        F.count("*").alias("lines"),
        F.min("line_id").alias("first"),
        F.max("line_id").alias("last"),
    )
    file_stats_df = files_df.join(line_stats_df, "file_id", "left").fillna(0)

    def restore_file(file: Row) -> None:
        for name in (file.folder, file.file_name):
            if name in ("", ".", "..") or "/" in name:
                raise ValueError(f"{name!r} is not a plain file or folder name.")
        num_partitions = file.lines // bounds.ROWS_PER_TASK + 2
        ids_per_partition = (file.last - file.first) // num_partitions + 1
        headers_df = spark.range(num_partitions, numPartitions=1).select(
            "id", F.lit(None), F.lit(file.header_text)
        )
        body_df = lines_df.filter(F.col("file_id") == file.file_id).selectExpr(
            f"(line_id - {file.first}L) DIV {ids_per_partition}L AS part",
            "line_id",
            "line_text",
        )
        output_df = (
            body_df.union(headers_df)
            .repartitionById(num_partitions, F.col("part").cast("int"))
            .sortWithinPartitions("line_id")
        )
        output_df.select("line_text").write.text(
            f"{output_dir}/{file.folder}/{file.file_name}"
        )

    parallel_map(
        spark,
        restore_file,
        bounds.collect_bounded(
            file_stats_df, bounds.MAX_REPORT_ROWS, "files to restore"
        ),
    )


def _header_names() -> Column:
    return F.expr(split_fields("header_text"))


def _split_file_lines(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Split the non-empty lines of the files in ``headers_df`` into a ``fields`` array."""
    joined_df = lookup_join(
        lines_df.filter("line_text != ''"),
        headers_df,
        "file_id",
        bounds.measure_size_bytes(headers_df),
    )
    return joined_df.filter("columns IS NOT NULL").withColumn(
        "fields", F.expr(split_fields("line_text"))
    )
