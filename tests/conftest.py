from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartilha.session import build_session
from cartilha.sources.lake import Lake
from tests.support.spark import NO_BROADCAST_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    shared_dir = tmp_path_factory.mktemp("shared")
    spark_conf = {
        "spark.checkpoint.dir": str(shared_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(shared_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "100",
        # Tests count input rows from stage metrics, and Spark retains only 1,000 stages by default.
        "spark.ui.retainedStages": "100000",
        # Use a non-UTC session time zone to verify that dates and hours are always computed in UTC.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session(os.cpu_count(), spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    with settings(spark, NO_BROADCAST_CONF):
        yield
