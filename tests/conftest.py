from concurrent.futures import ThreadPoolExecutor

import pytest

from roadflow.plans.catalog import all_queries
from roadflow.session import build_session
from tests import odd_tables
from tests.support import data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in UTC+05:45 to expose any dependence on the session time zone."""
    settings = {
        # Tests run many short plans, on which the JVM's optimizing compiler only wastes time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("roadflow tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


class DataFolders(dict):
    """Maps dataset names to folders. Sample datasets are resolved lazily when a test reads them."""

    def __missing__(self, name):
        return data_dir({"sample": "sf0.01", "small": "sf0.001"}[name])


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Provide folders for two sample datasets, handcrafted edge-case tables and empty tables."""
    return DataFolders(
        odd=write_tables(
            tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables()
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="session", autouse=True)
def pending_results(request, spark, folders):
    """Submit the queries of all selected tests that use ``result``, keyed by ``(name, folder)``.

    On small tables, planning and scheduling dominate, so several queries run concurrently. They
    use a separate session to isolate them from other tests' config changes.
    """
    queries = all_queries()
    session = spark.newSession()

    def run_query(name, folder):
        return queries[name](session, folders[folder]).toArrow()

    tests = [test for test in request.session.items if "result" in test.fixturenames]
    cases = [test.callspec.params for test in tests]
    unique_cases = dict.fromkeys((case["name"], case["folder"]) for case in cases)
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in unique_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(pending_results, name, folder):
    """Return the result of query ``name`` on dataset ``folder`` as an Arrow table."""
    return pending_results[name, folder].result()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of one test."""
    original_values = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(settings):
    """Disable automatic broadcast joins and AQE partition coalescing on the small test tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
