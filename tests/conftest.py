"""Shared fixtures for the Spark session and test data directories."""

import contextlib
import os

import pytest

from rarecast import build_session
from rarecast.session import BROADCAST_BYTES_KEY, CHECKPOINT_DIR_KEY, ROWS_PER_TASK_KEY
from tests import odd_tables
from tests.support import temporary_spark_conf, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Results must not depend on the time zone, so test in one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    # Start outside the repository to simulate a cluster whose workers cannot import the package.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture
def tight_limits(spark):
    """Lower the limits so small tables exercise the skew-handling and non-broadcast code paths."""
    with temporary_spark_conf(
        spark, {ROWS_PER_TASK_KEY: "12", BROADCAST_BYTES_KEY: "0"}
    ):
        yield


@pytest.fixture(params=["sample", "odd and tight"])
def data_dir(request):
    """Provide the sample tables with default limits, or the edge-case tables with tight limits."""
    if request.param == "sample":
        return request.getfixturevalue("small_dir")
    request.getfixturevalue("tight_limits")
    return request.getfixturevalue("odd_dir")
