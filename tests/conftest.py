import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from newsloom.session import build_session, temporary_settings
from newsloom.sinks.warehouse import Warehouse
from tests.awkward import make_edge_case_tables, make_null_filled_tables
from tests.tables import HOT_KEY_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def barren_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("barren"), **make_null_filled_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def land(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Provide a function that writes tables to the test's landing directory and returns its path."""
    return partial(write_tables, tmp_path / "landed")


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def warehouse(spark: SparkSession, output_dir: str) -> Warehouse:
    return Warehouse(spark, output_dir)


@pytest.fixture
def hot_keys(spark: SparkSession) -> Iterator[None]:
    with temporary_settings(spark, HOT_KEY_SETTINGS):
        yield


@pytest.fixture
def write_plans(monkeypatch: pytest.MonkeyPatch) -> dict[str, str]:
    """Capture the physical plan of every Parquet write during the test, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        with temporary_settings(
            writer._df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            plans[path] = writer._df._jdf.queryExecution().sparkPlan().toString()
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"
