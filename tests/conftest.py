import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

# Collected timestamps are naive datetimes in the process's zone: keep it UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(name: str) -> str:
    """A folder of test tables: sf0.001, sf0.01, sf0.1 or the odd copy beside them."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if name == "odd" and not os.path.isdir(path):
        pytest.skip("no odd copy of the tables beside the scales")
    return path


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("eventlake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture()
def scratch(spark):
    from eventlake.session import run_dir

    return run_dir(spark, "test")
