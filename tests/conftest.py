from __future__ import annotations

import os
from pathlib import Path

import pytest

from herdlake.plans.exploration.frames import open_frames
from herdlake.plans.star.model import StoredStar
from herdlake.session import build_session
from tests.builders import write_dirty_tables, write_tables
from tests.compare import run_reference_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # Tests run many short queries, where large memory pages and the optimising JIT add overhead.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("herdlake tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def measuring_spark(spark):
    """Return a session where every lookup table is measured and exceeds the broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_dirty_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows to raw tables in a new directory and returns its path."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("raw"), **rows)


class _LazyStarSchemaTables(dict):
    """Star schema tables, each built from its reference SQL on first access."""

    def __init__(self, spark, data_dir):
        self._spark, self._folder = spark, data_dir

    def __missing__(self, table):
        return self.setdefault(
            table,
            self._spark.createDataFrame(run_reference_sql(table.name, self._folder)),
        )


@pytest.fixture
def star(spark, tables):
    """Return a factory for a star schema of already cleaned tables, as in a loaded warehouse."""
    return lambda **rows: StoredStar(
        spark, _LazyStarSchemaTables(spark, tables(**rows))
    )


@pytest.fixture
def frames(spark, tables):
    return lambda **rows: open_frames(spark, tables(**rows))
