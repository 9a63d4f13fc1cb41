"""Shared test fixtures."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from careloom.crosscheck import SqlLibrary
from careloom.session import create_session
from careloom.storage.warehouse import Warehouse
from careloom.tuning import HOT_KEY_ROWS, SMALL_TABLE_BYTES, ConfigurableLimit
from tests.awkward import generate_edge_case_tables
from tests.clinic import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with a midnight DST gap, which must not affect results."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.driver.memory": "4g",
    }
    session = create_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample clinic dataset with about 700 patients."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return the path to generated tables with ties, nulls, duplicates and malformed text."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def statements() -> SqlLibrary:
    return SqlLibrary()


@pytest.fixture
def clinic(spark, tmp_path) -> Callable[..., str]:
    """Return a factory for source directories. Omitted tables are empty, except the sites."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"sources-{next(counter)}", tables)


@pytest.fixture
def target_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, target_dir) -> Warehouse:
    return Warehouse(spark, target_dir)


@pytest.fixture
def plan_of(capsys) -> Callable[[DataFrame], str]:
    """Return a function that captures a DataFrame's physical plan."""

    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tune(spark) -> Iterator[Callable[[ConfigurableLimit, int], None]]:
    """Yield a function that overrides configurable limits for the duration of a test."""
    overridden_settings = []

    def override(limit: ConfigurableLimit, value: int) -> None:
        overridden_settings.append(limit.setting)
        spark.conf.set(limit.setting, value)

    yield override
    for setting in overridden_settings:
        spark.conf.unset(setting)


@pytest.fixture
def as_if_large(tune) -> None:
    """Treat every table as large and any key with more than eight rows as a hot key."""
    tune(SMALL_TABLE_BYTES, 0)
    tune(HOT_KEY_ROWS, 8)
