"""Shared fixtures: one local Spark session, the test-data folder and fresh output folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tiltwatch.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="tiltwatch-tests")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session.conf.set("tiltwatch.output.dir", f"{scratch}/out")
    yield session
    session.stop()


@pytest.fixture()
def out_dir(tmp_path) -> str:
    return str(tmp_path)
