import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with DST and a half-hour offset to verify that transaction timestamps are time zone independent.
    "spark.sql.session.timeZone": "America/St_Johns",
    # The tests run thousands of tiny jobs, so startup time matters more than JIT optimization.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]").config(map=SPARK_CONF).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    """Path to the sample dataset with 1,000 training transactions."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Path to the sample dataset with 10,000 training transactions."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Path to the sample dataset with 100,000 training transactions."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir):
    """Path to small generated edge-case tables and a copy of the sample model."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, model_dir=small_dir)
    return str(data_dir)
