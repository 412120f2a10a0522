import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from quillgauge import get_session
from quillgauge.plans import all_queries
from quillgauge.sources.storage import Location
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        # Use a zone far from UTC so that tests fail if a result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the tables in sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(tmp_path_factory, data_folder) -> dict[str, str]:
    """Return the folder of each test dataset: generated data, a small set of edge cases, and empty tables."""
    return {
        "generated": str(data_folder / "sf0.01"),
        "awkward": samples.write_tables(
            tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables()
        ),
        "empty": samples.write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_at_marker(monkeypatch):
    """Inject a single failure after the job's n-th step is written but before its commit marker is created."""

    def inject_failure(n: int) -> None:
        original_touch, calls = Location.touch, []

        def touch_or_fail(location: Location) -> None:
            calls.append(location)
            if len(calls) == n:
                raise InterruptedError
            original_touch(location)

        monkeypatch.setattr(Location, "touch", touch_or_fail)

    return inject_failure


@pytest.fixture(scope="session")
def pending_results(request, spark, folders):
    """Run the queries of all selected tests concurrently, since a single query on small tables leaves cores idle."""
    queries = all_queries()

    def run_query(name: str, tables: str) -> pa.Table:
        return queries[name](spark, folders[tables]).toArrow()

    query_keys = [
        _query_and_tables(item)
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {key: pool.submit(run_query, *key) for key in dict.fromkeys(query_keys)}


@pytest.fixture(params=["generated", "awkward", "empty"])
def tables(request, folders) -> str:
    """Parametrize a test over the dataset folders."""
    return folders[request.param]


@pytest.fixture
def result(request, tables, pending_results) -> pa.Table:
    """Return the result of running the query named in the test's `query` marker on `tables`."""
    return pending_results[_query_and_tables(request.node)].result()


def _query_and_tables(item: pytest.Item) -> tuple[str, str]:
    return item.get_closest_marker("query").args[0], item.callspec.params["tables"]
