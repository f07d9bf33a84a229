"""Shared fixtures for the Spark session and test directories."""

import os
from functools import partial
from pathlib import Path

import pytest

from runsheet.session import HOT_GROUP_ROWS_CONF, build_session
from tests.disturbed import write_fuzzed_tables
from tests.support import setting
from tests.worked import result_of


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        # Use only the C1 JIT compiler, which suits thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("runsheet-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def disturbed_tables(data_folder, tmp_path_factory) -> str:
    return str(
        write_fuzzed_tables(
            data_folder / "sf0.01", tmp_path_factory.mktemp("disturbed")
        )
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def query(spark, tmp_path):
    """Return a helper that runs a predefined query on the given rows for each table."""
    return partial(result_of, spark, tmp_path)


@pytest.fixture(params=["whole groups", "sliced groups"])
def any_group_size(request, spark):
    """Run a test twice, the second time treating all but the smallest groups as hot (skewed)."""
    with setting(
        spark, HOT_GROUP_ROWS_CONF, 2 if request.param == "sliced groups" else 10**9
    ):
        yield
