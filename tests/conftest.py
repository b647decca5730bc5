import os
from pathlib import Path

import pytest

from gapscout.session import build_session, session_settings
from gapscout.sources.tables import SourceTables
from gapscout.sources.warehouse import Warehouse
from tests.helpers import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Disable the C2 JIT compiler: tests are too short to amortize its compilation overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def tiny(spark, tiny_dir) -> SourceTables:
    return SourceTables(spark, tiny_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def like_large_data(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield
