"""Helpers for Hadoop-compatible file systems and the cluster's shared working directory.

This module never deletes data. A rerun moves the previous output to a sibling ``_replaced``
directory, so a mistyped path or a failed write cannot cause data loss.
"""

import itertools
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tabwright.errors import SharedFolderError

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. The path is stable across calls.

    Uses ``spark.checkpoint.dir``, falling back to the path passed to ``setCheckpointDir``.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
    active_dir = sc.getCheckpointDir()
    if not configured_dir and not active_dir:
        raise SharedFolderError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    if not active_dir:
        sc.setCheckpointDir(configured_dir)
    # Spark writes checkpoints to its own subdirectory of the directory it was given.
    return (
        configured_dir.rstrip("/") if configured_dir else active_dir.rpartition("/")[0]
    )


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/tabwright/{prefix}-{_timestamped_id()}"


@contextmanager
def resumable_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield the directory of the unfinished run for ``name``, or a new one, and mark it finished on success."""
    run_dirs = (
        f"{shared_folder(spark)}/tabwright/{name}/run-{run_no}"
        for run_no in itertools.count(1)
    )
    run_dir = next(
        run_dir for run_dir in run_dirs if not exists(spark, f"{run_dir}/_finished")
    )
    yield run_dir
    write_file(spark, f"{run_dir}/_finished", "")


def materialise(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint, which survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and move it to ``path`` once the write has succeeded."""
    target_path = _resolve_hadoop_path(spark, path)[1]
    parent_dir = target_path.getParent().toString()
    write_id = _timestamped_id()
    # Spark ignores names that start with an underscore, unless they look like partition directories.
    staging_path = f"{parent_dir}/_staged-{write_id}"
    yield staging_path
    if exists(spark, path):
        _move(spark, path, f"{parent_dir}/_replaced/{target_path.getName()}-{write_id}")
    _move(spark, staging_path, path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in ``directory`` in code point order, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of a directory tree."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Write a small file via a staging path, so readers never see a partial write."""
    with replacing(spark, path) as staging_path:
        file_system, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _move(spark: SparkSession, source: str, destination: str) -> None:
    file_system, target_path = _resolve_hadoop_path(spark, destination)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {destination}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def _timestamped_id() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
