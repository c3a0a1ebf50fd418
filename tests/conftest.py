from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
import pytest

from quotemart.plans.catalog import discover_queries
from quotemart.session import build_session
from tests import odd_market
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    log_dir = tmp_path_factory.mktemp("logs")
    session = build_session(
        "quotemart-tests",
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={log_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample dataset, which covers about 100 symbols."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small tables of edge-case rows and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_market.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write empty versions of the edge-case tables and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_market.TABLES, [])
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def tables(request) -> str:
    """Parametrize a test over the sample, edge-case and empty dataset directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def query_runs(request, spark) -> dict[tuple[str, str], Future]:
    """Run the queries of all selected tests concurrently.

    On small tables a query spends most of its time waiting, so overlapping them saves time.
    """
    queries = discover_queries()
    query_tests = (
        item for item in request.session.items if "result" in item.fixturenames
    )
    cases = [item.callspec.params for item in query_tests]
    unique_cases = {
        (case["query"], request.getfixturevalue(case["tables"])) for case in cases
    }

    def run_query(name: str, data_dir: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {
            case: pool.submit(run_query, *case)
            for case in sorted(unique_cases, reverse=True)
        }


@pytest.fixture
def result(query_runs, query, tables) -> pa.Table:
    """Return the result of running the test's ``query`` parameter on ``tables``."""
    return query_runs[query, tables].result()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so small shuffles keep many partitions, like large ones."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def shuffle_files(spark):
    """Return a function that gets the size of each shuffle file currently on disk."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(directory.getPath()) for directory in disk_manager.localDirs()]

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file for root in local_dirs for file in root.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    return get_file_sizes


@pytest.fixture
def shuffled_bytes(shuffle_files):
    """Return a function that measures the shuffle bytes written by an action.

    Shuffle files are polled while the action runs because garbage collection may delete them.
    """

    def measure(action) -> int:
        existing, seen = shuffle_files(), {}
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(action)
            while wait([future], timeout=0.2).not_done:
                seen |= shuffle_files()
        future.result()
        return sum(
            size
            for file, size in (seen | shuffle_files()).items()
            if file not in existing
        )

    return measure
