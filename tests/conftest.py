import os
from pathlib import Path

import pytest

from tests import odd_tables
from wickflow.operators.skew import BROADCAST_BYTES_SETTING, MIN_CHUNK_ROWS_SETTING
from wickflow.session import create_local_session, session_settings

# Force small tables through the large-table code paths: chunked series and salted joins.
FORCE_SPLIT_CONF = {MIN_CHUNK_ROWS_SETTING: "1", BROADCAST_BYTES_SETTING: "0"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        # The JVM's optimising JIT compiler is not worth its overhead for thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = create_local_session(4, "6g", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["whole", "split"])
def routes(request, spark):
    """Run a test on both the small-data code path and the path for large, skewed data."""
    with session_settings(spark, FORCE_SPLIT_CONF if request.param == "split" else {}):
        yield request.param


@pytest.fixture
def split(spark):
    with session_settings(spark, FORCE_SPLIT_CONF):
        yield


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, spark):
    """Run a test on the sample tables with defaults, and on the edge-case tables with forced chunking and salting."""
    with session_settings(spark, FORCE_SPLIT_CONF if request.param == "odd" else {}):
        yield request.getfixturevalue(f"{request.param}_dir")
