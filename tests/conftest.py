from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from millrace.operators import joins, ordered
from millrace.session import build_local_session
from millrace.tables.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_local_session(
        4,
        {
            "spark.driver.memory": "3g",
            # Tests run most code paths only a few times, so full JIT optimization isn't worth the cost.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "2",
            # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Marquesas",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return _test_data_dir("sf0.1")


def open_lake(spark: SparkSession, base_dir: Path) -> Lake:
    """Open the lake under ``base_dir`` with a unique prefix to simulate a fresh catalog."""
    return Lake(spark, str(base_dir / "lake"), f"test_{uuid.uuid4().hex[:8]}_")


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return open_lake(spark, tmp_path)


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-input code paths: disable broadcast joins, salt keys and use many blocks."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(ordered, "BLOCK_BITS", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
