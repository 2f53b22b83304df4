"""Shared fixtures for the Spark session and input data directories."""

import os
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from stagewise.session import get_spark
from stagewise.sources.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with daylight saving. Results must not depend on the time zone."""
    configs = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "6g",
    }
    session = get_spark("local[*]", configs)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(setting):
    """Disable automatic broadcast joins so that joins shuffle, as they do on large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def shuffled_bytes(spark, monkeypatch):
    """Return a function that reports the shuffle bytes written so far in the test.

    Spark cleans up old shuffle files, so their sizes are also recorded after every Parquet write.
    """
    local_dirs = [
        Path(str(local_dir))
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    original_write = DataFrameWriter.parquet

    def measure_shuffle_bytes():
        for path in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size
        return sum(file_sizes.values())

    def write_and_measure(*args, **kwargs):
        original_write(*args, **kwargs)
        measure_shuffle_bytes()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    return measure_shuffle_bytes


@pytest.fixture(scope="session")
def tables_dir():
    """Return the root directory of the test tables, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(tables_dir):
    """Return the directory of the sample wholesale dataset (about 10,000 orders)."""
    return f"{tables_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables with skewed keys, ties, duplicates and nulls, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a Warehouse whose directory does not exist yet."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
