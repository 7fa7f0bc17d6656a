"""Write tables and reports, replacing the output of any previous run."""

import csv
import io
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.values import column
from tabwright.runtime import bounds, storage
from tabwright.runtime.threads import parallel_map, run_concurrently
from tabwright.sources.bundles import Bundle, save_bundle


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame over the written files to avoid recomputation."""
    with storage.replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(report_df: DataFrame, path: str) -> None:
    """Write a CSV report with a header, preserving row order. Large reports become a directory of part files."""
    rows = report_df.limit(bounds.MAX_REPORT_ROWS + 1).collect()
    if len(rows) > bounds.MAX_REPORT_ROWS:
        with storage.replacing(report_df.sparkSession, path) as staging_path:
            writer = report_df.write.options(
                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
            )
            writer.csv(staging_path, header=True, escape='"')
        return
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([report_df.columns, *rows])
    storage.write_file(report_df.sparkSession, path, buffer.getvalue())


def write_reports(reports: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write each report as ``<name>.csv``."""
    spark = next(iter(reports.values())).sparkSession
    parallel_map(
        spark,
        lambda name: write_csv(reports[name], f"{output_dir}/{name}.csv"),
        reports,
    )


def write_feature_matrix(
    pipeline: PipelineModel, df: DataFrame, columns: Sequence[str], output_dir: str
) -> DataFrame:
    """Save a fitted preprocessing pipeline, its ``slot_names`` and the feature ``vectors`` it produces from ``df``.

    Returns the saved ``columns`` plus the feature vector as ``features`` and its size as ``width``.
    """
    spark = df.sparkSession
    encoder = pipeline.stages[-1]
    vectors_df, _, _ = run_concurrently(
        spark,
        lambda: write_table(
            pipeline.transform(df).select(*map(column, columns), "features"),
            f"{output_dir}/vectors",
        ),
        lambda: write_table(encoder.slot_names(spark), f"{output_dir}/slot_names"),
        lambda: save_bundle(
            spark,
            Bundle(pipeline, {"width": encoder.settings.width}),
            f"{output_dir}/preparation",
        ),
    )
    return vectors_df.withColumn("width", F.lit(encoder.settings.width))
