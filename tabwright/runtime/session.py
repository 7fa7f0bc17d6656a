"""Configure a SparkSession for the CLI and make this package importable on executors."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tabwright.runtime import storage

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_to = weakref.WeakSet()
_shipping_lock = threading.Lock()


def session_builder(app_name: str = "tabwright") -> SparkSession.Builder:
    """Return a session builder with recommended settings, none of which affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    with _shipping_lock:
        if spark.sparkContext in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = f"{storage.unique_folder_path(spark, 'source')}.zip"
        storage.write_file(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_to.add(spark.sparkContext)
