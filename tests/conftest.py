from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from annalake.operators.skew import LARGE_KEY_ROWS
from annalake.session import start_session
from tests.support.feeds import generate_edge_case_feeds, write_feeds


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session with a time zone that observes DST and a low row threshold for skewed keys."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.maxMetadataStringLength": "2000",
        LARGE_KEY_ROWS: "25",
        # The test tables are so small that compilation takes longer than execution.
        "spark.sql.codegen.wholeStage": "false",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    }
    session = start_session("annalake-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that skewed keys are split across partitions even on tiny inputs."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(
    params=[1, 25, 10**6], ids=["all keys split", "some keys split", "no key split"]
)
def any_split(
    request: pytest.FixtureRequest, spark: SparkSession, many_partitions: None
) -> Iterator[None]:
    """Parametrize a test over skew thresholds that split all, some or none of the keys."""
    original_threshold = spark.conf.get(LARGE_KEY_ROWS)
    spark.conf.set(LARGE_KEY_ROWS, str(request.param))
    yield
    spark.conf.set(LARGE_KEY_ROWS, original_threshold)


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(test_data: Path) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"), {})
