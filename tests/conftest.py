"""Shared fixtures: one local Spark session and the table folders named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from radtrack.session import build_session

TABLES = ("measurements", "daily_chunks", "device_days", "elevation_replies", "elevation_cache")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="radtrack-test-")
    session = build_session("local[4]", 4, **{"spark.checkpoint.dir": scratch})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    """Small tables with nulls, repeated rows and repeated keys, beside the scale folders."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder")
    return path
