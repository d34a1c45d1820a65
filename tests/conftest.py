"""Shared fixtures: one local Spark session and the folder of input tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from scoreline.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="scoreline-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="scoreline-case-")
