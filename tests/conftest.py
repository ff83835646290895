import os
from pathlib import Path

import pytest

from pixelmill.session import MALLOC_CONFIG, build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "pixelmill tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            **MALLOC_CONFIG,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir) -> str:
    """Synthetic edge-case tables with nulls, duplicates, ties, hot keys and malformed values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), small_dir, made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    """A dataset in which every table is empty except for the stored models."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), small_dir, {})
