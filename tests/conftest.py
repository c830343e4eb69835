import os
from pathlib import Path

import pytest
from pyspark import SparkConf

from martforge.operators import skew
from martforge.session import create_session
from tests.awkward import write_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_session("martforge-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    if not SparkConf().get("spark.checkpoint.dir"):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture
def awkward_dir(tmp_path_factory, salting) -> str:
    """Write the edge-case tables, with hot-key salting enabled as it is for large tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def salting(monkeypatch):
    """Enable hot-key detection regardless of table size."""
    monkeypatch.setattr(skew, "LEAST_BYTES_TO_SPREAD", 0)


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "stored")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original = {}

    def apply_settings(overrides: dict) -> None:
        for name, value in overrides.items():
            original.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(dict(original))
