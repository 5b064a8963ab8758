"""Shared fixtures for the Spark session and test data folders."""

import pytest
from pyspark.sql import SparkSession

from tests.rough_data import generate_edge_case_tables
from tests.support import get_sample_folder, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # The tests run many small, similar queries, so planning and codegen dominate the runtime.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone with daylight saving time to expose any dependence on the time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def rough(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("rough"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def loadable(tmp_path_factory) -> str:
    """Return a folder of edge-case data that still satisfies every constraint."""
    return write_tables(
        tmp_path_factory.mktemp("loadable"), generate_edge_case_tables(orphans=False)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["rough", "sf0.01"])
def folder(request, rough) -> str:
    return rough if request.param == "rough" else get_sample_folder(request.param)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test data still spans multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
