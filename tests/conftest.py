"""Spark session and fixtures shared by all tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF, configured, data_dir
from venuecast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with daylight saving, to expose time-zone-dependent results."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["small", "as_if_large"])
def either_path(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with both the default and large-scale configs (salting, multiple ranges, no broadcasts)."""
    with configured(spark, LARGE_SCALE_CONF if request.param == "as_if_large" else {}):
        yield


@pytest.fixture(scope="session")
def tiny() -> str:
    """Return the directory of the smallest dataset (1,000 visits)."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    """Return the directory of the dataset with 10,000 visits."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables to a temporary directory and return its path."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
