"""Shared Spark session and input data fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ledgermart.session import build_session
from tests.support import write_input_tables
from tests.tangled import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to expose any time zone dependence.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with build_session("tests", "local[*]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def spread_out(spark: SparkSession) -> SparkSession:
    """Return a session without auto-broadcast or partition coalescing to mimic large-data plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def tangled(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder of small input tables with many ties, nulls, duplicates and conflicts."""
    return write_input_tables(
        tmp_path_factory.mktemp("tangled"), **generate_edge_case_tables(seed=2)
    )
