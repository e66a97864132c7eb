import os
from concurrent.futures import ThreadPoolExecutor
from sys import platform

import pytest
from pyspark.sql import SparkSession

from playtally.sources.storage import CommitLog
from tests.datasets import generate_edge_case_rows, write_tables

OVERLAP = 4
# Without its native library, Hadoop spawns a subprocess for every file it creates.
JAVA_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m"
    + " -Djdk.lang.Process.launchMechanism=VFORK" * (platform == "linux")
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC, so that time zone bugs show up as wrong dates.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.driver.extraJavaOptions", JAVA_OPTIONS)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def _no_cache_between_tests(spark):
    yield
    spark.catalog.clearCache()


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """`stop_before_commit(n)` makes the n-th commit from now fail once, after its data has been written."""
    original_add, failure_schedule = CommitLog.add, []

    def add_or_fail(commit_log, commit_id, entry):
        if failure_schedule and failure_schedule.pop():
            raise InterruptedError("stopped for the test")
        original_add(commit_log, commit_id, entry)

    monkeypatch.setattr(CommitLog, "add", add_or_fail)
    return lambda n: failure_schedule.extend([True] + [False] * (n - 1))


@pytest.fixture(scope="session")
def _started_checks(spark):
    with ThreadPoolExecutor(OVERLAP) as pool:
        yield pool, {}


@pytest.fixture
def overlapped(request, _started_checks):
    """`overlapped(check)` calls `check` with the test's parameters and runs the next few cases concurrently.

    On small tables Spark spends most of its time in single-threaded planning, so this greatly speeds up tests
    with many parametrized cases.
    """
    pool, futures = _started_checks
    cases = [
        case for case in request.session.items if case.function is request.function
    ]

    def run(check):
        for case in cases[cases.index(request.node) :][: 3 * OVERLAP]:
            if case not in futures:
                futures[case] = pool.submit(check, **case.callspec.params)
        return futures[request.node].result()

    return run
