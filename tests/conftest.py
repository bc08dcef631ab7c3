import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from suntally.session import build_session
from suntally.sources.fleet import Fleet
from suntally.sources.store import Store
from tests.awkward import write_edge_case_fleet


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a SparkSession in a time zone with its own DST transitions, which must not affect any result.

    Arrow batches are kept small to exercise code that carries rows across batch boundaries.
    """
    spark_conf = {
        "spark.driver.memory": "6g",
        # Generated code runs too briefly in tests to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def fleet(spark: SparkSession, sample_dir: str) -> Fleet:
    return Fleet(spark, sample_dir)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
