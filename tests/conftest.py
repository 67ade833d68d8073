import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger.session import build_session
from skyledger.sources.location import Location
from skyledger.sources.warehouse import Warehouse
from tests.awkward_tables import write_learnable_history

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use UTC+05:45 to expose expressions that depend on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def learnable_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("learnable")
    write_learnable_history(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="module", params=["small_data", "learnable_data"])
def model_data(request) -> str:
    """Parametrize model tests over both historical datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_config(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_config
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
