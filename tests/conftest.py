import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import EdgeCaseSeason
from tests.support.tables import RAW_TABLES, write_table
from touchline.session import GROUP_ROWS_SETTING, build_session
from touchline.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST and a half-hour offset exposes unintended time zone conversions.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return EdgeCaseSeason(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in RAW_TABLES:
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    """Treat any group of more than a few rows as too large for one task."""
    spark.conf.set(GROUP_ROWS_SETTING, "4")
    yield
    spark.conf.unset(GROUP_ROWS_SETTING)
