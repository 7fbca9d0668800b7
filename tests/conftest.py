import os
from pathlib import Path

import pytest

from headroom.config import Config
from headroom.market import Market
from headroom.session import build_session
from tests.awkward import build_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    """A market with realistic sample data, session-scoped so each table is computed only once."""
    return Market(spark, Config(str(sample_dir)))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return Market(spark, Config(awkward_dir))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """A market in which every table except the taxonomy is empty."""
    tables = {
        name: rows if name == "poi_taxonomy" else []
        for name, rows in build_edge_case_tables().items()
    }
    return Market(spark, Config(write_tables(tmp_path_factory.mktemp("empty"), tables)))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to exercise the join strategies used on large data."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
