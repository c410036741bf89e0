"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from pulselake.session import local_session
from pulselake.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark():
    # On tables this small, the optimising JIT compiler costs more time than it saves.
    session = local_session(cores=4, java_options="-XX:TieredStopAtLevel=1")
    session.sparkContext.setLogLevel("ERROR")
    # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Marquesas")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward(sample, tmp_path_factory) -> str:
    """Return the path to a copy of the sample snapshot with edge-case rows added."""
    snapshot_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_snapshot(Path(sample), snapshot_dir)
    return str(snapshot_dir)
