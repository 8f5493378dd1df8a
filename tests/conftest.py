"""Shared fixtures for the Spark session, input data directories and warehouses."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakewarden.operators.ordering import MIN_TASK_ROWS_SETTING
from lakewarden.session import build_session
from lakewarden.sources.database import Database, embedded_database
from lakewarden.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.support import settings

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    # The suite runs thousands of jobs too short to benefit from the JVM's optimizing compiler.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    session = build_session("lakewarden-tests", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum rows per task so small tables exercise the hot-key code paths."""
    with settings(spark, {MIN_TASK_ROWS_SETTING: "2"}):
        yield


@pytest.fixture
def database(spark: SparkSession) -> Iterator[Database]:
    with embedded_database(spark) as db:
        yield db


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse.open(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["parquet", "database"])
def any_warehouse(
    request: pytest.FixtureRequest, spark: SparkSession, tmp_path: Path
) -> Warehouse:
    """Return a warehouse, parametrized over the Parquet and database backends."""
    db = request.getfixturevalue("database") if request.param == "database" else None
    return Warehouse.open(spark, str(tmp_path / "warehouse"), db)
