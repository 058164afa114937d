"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loadline import schemas
from loadline.session import build_session
from loadline.sources.tables import Tables
from tests.odd_tables import write_edge_case_tables
from tests.support import append_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with DST transitions; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_folder(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> Path:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(sample_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(sample_dir, folder)
    return folder


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    folder = tmp_path_factory.mktemp("empty")
    for name in schemas.TABLES:
        append_file(folder, name, [])
    return folder


@pytest.fixture(scope="session")
def sample(spark: SparkSession, sample_dir: Path) -> Tables:
    return Tables(spark, str(sample_dir))


@pytest.fixture(scope="session")
def odd(spark: SparkSession, odd_dir: Path) -> Tables:
    return Tables(spark, str(odd_dir))
