import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from spendloom import Warehouse, build_session
from spendloom.runtime import BROADCAST_BYTES, ROWS_PER_TASK, session_setting
from tests.support.rough_data import write_dirty_copy

settings.register_profile(
    "spark", deadline=None, max_examples=5, database=None, derandomize=True
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the small dataset, injecting a hot key, many duplicates, nulls and extreme amounts."""
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(small_data), folder)
    return str(folder)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["small", "large"])
def either_scale(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with default settings, and with thresholds low enough to force large-table code paths."""
    if request.param == "small":
        yield
        return
    with session_setting(spark, BROADCAST_BYTES, -1), session_setting(
        spark, ROWS_PER_TASK, 7
    ):
        yield
