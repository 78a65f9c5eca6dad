"""Shared fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from graincast.queries.catalogue import discover_queries
from graincast.session import start_session
from tests.support.awkward_data import write_edge_case_tables
from tests.support.tables import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--data-folder",
        help="check the queries on this folder under TEST_DATA_DIR, instead of the made-up one",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # A shared class loader lets local tasks reuse code compiled during query planning.
            "spark.sql.artifact.isolation.enabled": "false",
            # DST transitions here occur at midnight, exposing any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session config for the duration of a test."""
    original_conf = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample():
    """Return the smallest sample dataset."""
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Create a small synthetic dataset with many nulls, duplicates, ties and malformed strings."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return Tables(data_dir)


@pytest.fixture(scope="session")
def tables(request, awkward):
    """Return the dataset that all queries are tested against."""
    folder_name = request.config.getoption("--data-folder", None)
    return (
        Tables(Path(os.environ["TEST_DATA_DIR"]) / folder_name)
        if folder_name
        else awkward
    )


@pytest.fixture(scope="session")
def query(request, spark, tables):
    """Return a function that looks up the collected rows of a named query run on ``tables``.

    Query planning dominates runtime on small data, so all queries whose names appear in the
    selected test names are run concurrently before the first of those tests.
    """
    queries = discover_queries()
    test_names = " ".join(
        item.name for item in request.session.items if "query" in item.fixturenames
    )
    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {
            name: pool.submit(
                lambda query_fn: query_fn(spark, tables.folder).collect(), queries[name]
            )
            for name in queries
            if name in test_names
        }
    return lambda name: futures[name].result()
