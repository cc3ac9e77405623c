import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from fleetgauge.jobs.workspace import Workspace
from fleetgauge.runtime import build_session
from fleetgauge.sinks.transports import FolderTransport

# Pickle by value: test transports and connections run on executors, which cannot import this package.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so that tests can exercise retries.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def out(spark: SparkSession, tmp_path: Path) -> Workspace:
    transport = FolderTransport(spark, str(tmp_path / "delivered documents"))
    return Workspace(spark, str(tmp_path / "out"), transport)
