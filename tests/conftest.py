"""Shared pytest fixtures for the Spark session and input tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from moodwire.session import build_session
from tests.support import odd_rows
from tests.support.tables import InputTables, write_tables

TABLE_BUILDERS = {"handmade": odd_rows.tables, "empty": odd_rows.empty_tables}


def pytest_generate_tests(metafunc):
    """Parametrize query tests over the TEST_TABLES datasets, generated or in TEST_DATA_DIR."""
    if "tables" in metafunc.fixturenames:
        dataset_names = os.environ.get("TEST_TABLES", "handmade,sf0.01").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks once to mimic cluster behaviour.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset with DST, since results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    if request.param in TABLE_BUILDERS:
        return write_tables(
            tmp_path_factory.mktemp(request.param), TABLE_BUILDERS[request.param]()
        )
    return InputTables(os.path.join(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run the module's selected queries concurrently and map each to an Arrow table future."""
    tests = [test for test in request.session.items if test.module is request.module]
    queries = [
        test.callspec.params["query"] for test in tests if "query" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, tables.path).toArrow(), query
            )
            for query in dict.fromkeys(queries)
        }


@pytest.fixture(scope="session")
def handmade(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("handmade"), odd_rows.tables())


@pytest.fixture(scope="session")
def sample():
    return InputTables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
