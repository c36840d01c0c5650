import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from shelfledger.session import build_session
from shelfledger.storage.warehouse import Warehouse
from tests.awkward import build_edge_case_rows
from tests.sessions import changed_settings
from tests.tables import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to compare results on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # Tests are too short to benefit from the JVM's optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(
        Path(
            os.environ["TEST_DATA_DIR"], request.config.getoption("--tables", "sf0.01")
        )
    )


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("awkward"), build_edge_case_rows()
    ).folder


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {}).folder


@pytest.fixture(params=["data_dir", "awkward_dir"])
def either_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def landed(spark, tmp_path_factory):
    """Return a factory that writes the given rows as landed tables in a new directory."""
    return lambda **rows: write_tables(spark, tmp_path_factory.mktemp("landed"), rows)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))
