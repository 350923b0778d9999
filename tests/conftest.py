import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from duebook.sizing import TASK_ROWS_SETTING
from tests.session_settings import configured

pytest.register_assert_rewrite("tests.comparison")

# Force small test inputs through the code paths used for large datasets on a cluster.
LARGE_DATA_CONF = {
    TASK_ROWS_SETTING: "5",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# The suite runs thousands of tiny jobs, so compilation and per-job overhead dominate its runtime.
LOW_OVERHEAD_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession in a time zone with DST to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=LOW_OVERHEAD_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds the sample ledgers sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def at_either_size(spark, request):
    with configured(spark, LARGE_DATA_CONF if request.param == "large" else {}):
        yield
