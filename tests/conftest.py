import os

import pytest

from cartwright.session import build_session, child_session
from tests.messy_shop import generate_messy_tables
from tests.tables import write_tables

_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.{}BasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Tuned for running thousands of tiny queries, many of them similar.
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.checkpointFileManagerClass": _CHECKPOINT_MANAGER.format(
            "FileSystem"
        ),
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    with build_session("cartwright tests", settings) as session:
        yield session


@pytest.fixture(scope="session")
def as_on_a_cluster(spark):
    """Return a session with Spark's default checkpoint file manager, which is slow locally."""
    manager = _CHECKPOINT_MANAGER.format("FileContext")
    return child_session(
        spark, {"spark.sql.streaming.checkpointFileManagerClass": manager}
    )


@pytest.fixture(scope="session")
def small_shop():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_shop():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(tmp_path_factory):
    """Return a factory that writes a data folder from rows per table; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("shop"), **tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
