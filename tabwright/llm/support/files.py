"""Direct file I/O from Spark tasks, on any shared file system that PyArrow supports."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tabwright.runtime import storage


def resolve_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as a URI or absolute path for use on any node. Raise if it is not empty."""
    if storage.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty; choose a new folder.")
    return folder.rstrip("/") if urlsplit(folder).scheme else os.path.abspath(folder)


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden staging file and rename it to ``path`` on success.

    A failed task leaves no partial output visible to readers, and its retry commits to the same path.
    """
    filesystem, target_path = _resolve_filesystem(path)
    folder = posixpath.dirname(target_path)
    staging_path = f"{folder}/.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        staging_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(staging_path, target_path)


def open_input_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            path.removeprefix("file:").removeprefix("//")
        )
    # Hadoop uses the s3a:// scheme, but PyArrow expects s3://.
    return fs.FileSystem.from_uri(
        "s3" + path.removeprefix("s3a") if scheme == "s3a" else path
    )
