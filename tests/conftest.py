from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from casemart.session import build_session, changed_settings
from casemart.sources.landing import LandingFolder
from casemart.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def stored_dir(data_dir) -> str:
    """Path to a partially processed warehouse with a few thousand reports."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to a small warehouse in which nearly every row is an edge case."""
    return write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.create(spark, tmp_path / "warehouse")


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    (tmp_path / "landing").mkdir()
    return LandingFolder(spark, tmp_path / "landing")


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles use multiple tasks, like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
