import os
from pathlib import Path

import pytest

from tests.awkward import make_edge_case_tables
from tests.builders import DataFrameFactory
from threadmill.session import build_session

# The tests run many short queries, so the optimising JIT compiler would cost more time than it saves.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn384m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.sql.shuffle.partitions": "3",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session(4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def make(spark) -> DataFrameFactory:
    return DataFrameFactory(spark)


@pytest.fixture(scope="session")
def awkward_dir(make, tmp_path_factory) -> Path:
    """Write the edge-case tables to a temporary directory and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in make_edge_case_tables().items():
        make.file(data_dir / f"{name}.parquet", name, rows)
    return data_dir
