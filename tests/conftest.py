"""Shared fixtures for the Spark session and test snapshots."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from starlens.session import build_session
from tests.comparing import assert_matches_sql
from tests.snapshots import generate_edge_case_tables, write_snapshot

# On inputs this small, the optimising JIT compiler costs more time than it saves.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "starlens-tests",
        {
            # Allow two attempts per task so that tests can simulate task failures and retries.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone far from UTC to expose accidental date-to-timestamp conversions.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """A realistic snapshot of 40,000 sales and eight pending deliveries."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """A small snapshot of edge cases: ties, nulls, unmatched keys and unusual strings."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A snapshot whose tables have no rows."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def snapshot(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Map each selected (job, snapshot) to a future that checks it against the module's `STATEMENTS`.

    Jobs this small are mostly idle, so they run concurrently and each test awaits its own future.
    """

    def compare(job, snapshot_dir):
        assert_matches_sql(
            job(spark.newSession(), snapshot_dir),
            snapshot_dir,
            request.module.STATEMENTS[job],
        )

    cases = [
        (
            item.callspec.params["job"],
            request.getfixturevalue(item.callspec.params["snapshot"]),
        )
        for item in request.session.items
        if item.module is request.module and "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(compare, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def make_snapshot(tmp_path_factory):
    """Build a snapshot from lists of partial rows, keyed by table name."""
    return lambda **tables: write_snapshot(
        tmp_path_factory.mktemp("snapshot"), **tables
    )


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
