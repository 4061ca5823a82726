"""Shared fixtures: a local Spark session and the test datasets."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from moodwire.session import build_session
from tests import samples

MAX_CONCURRENT_REPORTS = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    # The test tables are too small to benefit from the JVM's optimising JIT compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("SPARK_SUBMIT_OPTS", jvm_options)
    session = build_session(
        "moodwire tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides session config for the duration of one test."""
    original_values = {}

    def set_config(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_config
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Submit the reports that a module's selected tests request through ``parametrize_reports``.

    Stage scheduling overhead dominates on small tables, so several reports run concurrently.
    """

    def run_report(
        report: Callable[[SparkSession, str], DataFrame], dataset_dir: str
    ) -> pa.Table:
        return report(spark, dataset_dir).toArrow()

    cases = dict.fromkeys(
        (test.callspec.params["report"], test.callspec.params["tables"])
        for test in request.session.items
        if test.module is request.module and "results" in test.fixturenames
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_REPORTS)
    yield {
        (report, tables): pool.submit(
            inheritable_thread_target(spark)(run_report),
            report,
            request.getfixturevalue(f"{tables}_dir"),
        )
        for report, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results: dict[tuple, Future], report: Callable, tables: str) -> pa.Table:
    return results[report, tables].result()


@pytest.fixture
def data_dir(request: pytest.FixtureRequest, tables: str) -> str:
    return request.getfixturevalue(f"{tables}_dir")


@pytest.fixture
def run(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a function that runs a report on tables passed as ``table_name=rows`` arguments."""
    return lambda report, **tables: report(
        spark, samples.write_tables(tmp_path, **tables)
    )


def get_generated_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))
