import os
from pathlib import Path

import pytest

from tabwright.runtime import bounds
from tabwright.runtime.session import session_builder
from tests import awkward_rows

JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="a folder in TEST_DATA_DIR on which to run the query tests instead",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a non-UTC SparkSession to expose time zone dependencies. Failed tasks are retried once."""
    session = (
        session_builder("tabwright-tests")
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(request, data_root, tmp_path_factory) -> str:
    """Return a directory with the smallest dataset plus edge-case rows, unless ``--tables`` overrides it."""
    dataset_name = request.config.getoption("--tables", None)
    if dataset_name:
        return str(data_root / dataset_name)
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_rows.write_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def learnable_dir(request, data_root) -> str:
    """Return the directory of a dataset large enough for meaningful holdout accuracy."""
    return str(data_root / (request.config.getoption("--tables", None) or "sf0.01"))


@pytest.fixture
def collected_bytes(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of each table collected to the driver with ``toArrow``."""
    sizes, dataframe_cls = [], type(spark.range(0))
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the broadcast and per-task limits so that small inputs exercise the large-data code paths."""
    monkeypatch.setattr(bounds, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(bounds, "ROWS_PER_TASK", 20)
