from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from minutebook.operators import skew
from minutebook.session import build_session
from minutebook.sources.tables import SCHEMAS
from tests.awkward_tables import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def salting_at_any_size() -> Iterator[None]:
    """Force salting so that small test tables exercise the same code path as large ones."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(skew, "MIN_ROWS_TO_SALT", 1)
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )
