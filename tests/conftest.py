"""Shared pytest fixtures for Spark sessions and input directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from subledger.session import build_session
from subledger.storage.snapshots import StoredTable
from tests.feeds import IncrementalSource
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "subledger tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC with daylight saving time, so that code relying on the session time zone fails.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def as_if_large(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast and AQE off, so small inputs exercise the salted and sliced code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def narrow(spark: SparkSession) -> SparkSession:
    """Return a session for streaming tests with only two shuffle partitions, since each commits its own state store."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def out(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def shop_dir(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes the given rows to a directory of tables; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path / "in", tables)


@pytest.fixture
def arrivals(spark: SparkSession, tmp_path: Path) -> IncrementalSource:
    return IncrementalSource(tmp_path / "arrivals")


@pytest.fixture
def opened(monkeypatch) -> set[Path]:
    """Record the path of every file opened through ``StoredTable.read``."""

    def spy_read(table, *args):
        for path in (Path(path.removeprefix("file:")) for path in table.paths):
            opened_files.update(path.glob("*.parquet") if path.is_dir() else [path])
        return original_read(table, *args)

    original_read = StoredTable.read
    opened_files = set()
    monkeypatch.setattr(StoredTable, "read", spy_read)
    return opened_files
