import os

import pytest
from pyspark.sql import SparkSession

from lumenfold.operators.skew import SLICE_ROWS_CONF
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    """Local Spark session that retries each failed task once, to mimic a cluster."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the smallest provided test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Path to a provided test dataset with enough places to evaluate model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to small edge-case tables, skewed so that one place has a third of all rows."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to empty tables with the same schemas as those in ``awkward_dir``."""
    tables = {
        name: table.slice(0, 0) for name, table in awkward_tables.build_tables().items()
    }
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def tiny_slices(spark):
    """Treat keys with about a hundred rows as hot, so that small tables exercise skew handling."""
    spark.conf.set(SLICE_ROWS_CONF, "32")
    yield
    spark.conf.unset(SLICE_ROWS_CONF)
