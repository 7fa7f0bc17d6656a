import csv
import io
import random
from types import SimpleNamespace

import pandas as pd
import pytest
from tabwright.plans import raw_files
from tabwright.runtime import storage
from tabwright.runtime.bounds import local_table
from tabwright.sources import exports, sinks, tables
from tests.helpers import collect_as_pandas, rows, read_pandas_table


def write_text_file(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_text(text)
    return str(path)


def test_csv_scan_with_inferred_schema_matches_pandas(spark, learnable_dir):
    (file,) = (
        read_pandas_table(learnable_dir, "csv_files")
        .query("file_name == 'samples.csv'")
        .itertuples()
    )
    lines = (
        read_pandas_table(learnable_dir, "csv_lines")
        .query(f"file_id == {file.file_id}")
        .sort_values("line_id")
        .line_text
    )
    expected = pd.read_csv(
        io.StringIO("\n".join([file.header_text, *lines])), on_bad_lines="skip"
    )
    actual = collect_as_pandas(raw_files.csv_scan(spark, learnable_dir), "row_no").drop(
        columns="row_no"
    )
    pd.testing.assert_frame_equal(actual.convert_dtypes(), expected.convert_dtypes())


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    schema = "file_id bigint, folder string, file_name string, header_text string"
    files_df = local_table(spark, [(1, "..", "a.csv", "a")], schema)
    lines_df = local_table(
        spark, [], "line_id bigint, file_id bigint, line_text string"
    )
    with pytest.raises(ValueError, match="plain file or folder name"):
        exports.restore_files(files_df, lines_df, str(tmp_path / "root"))


def test_ingest_is_idempotent(spark, small_dir, tmp_path):
    files_df, lines_df = (
        tables.read_table(spark, small_dir, name) for name in ("csv_files", "csv_lines")
    )
    for _ in range(2):
        parsed_df = raw_files.ingest_clinical(
            files_df.where("folder = 'clinic'"), lines_df, str(tmp_path)
        )
    accepted_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantine")
    )
    assert rows(accepted_df) == rows(parsed_df.where("error IS NULL").drop("error"))
    assert rows(quarantine_df) == rows(
        parsed_df.where("error IS NOT NULL")
        .join(lines_df, "line_id")
        .select(quarantine_df.columns)
    )


def test_file_is_overwritten_only_on_successful_write(spark, tmp_path):
    path = tmp_path / "metrics.csv"
    sinks.write_csv(spark.range(1), str(path))
    sinks.write_csv(
        local_table(spark, [("b,c", 0.5), ("a", None)], "name string, f1 double"),
        str(path),
    )
    with pytest.raises(ZeroDivisionError), storage.replacing(spark, str(path)):
        raise ZeroDivisionError
    assert path.read_text() == 'name,f1\n"b,c",0.5\na,\n'
    assert [
        backup.read_text() for backup in (tmp_path / "_replaced").glob("metrics*")
    ] == ["id\n0\n"]


def test_shared_folder_requires_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [storage.shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]
    context.getCheckpointDir = lambda: "hdfs:///given/spark-chosen"
    assert (
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
        == "hdfs:///given"
    )
