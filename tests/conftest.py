"""Shared fixtures: one local Spark session and the test-data folders.

The folder that holds sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import tempfile

import pytest

from wellspring.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wellspring-tests-")
    s = build_session("wellspring-tests", master="local[4]", shuffle_partitions=4,
                      checkpoint_dir=os.path.join(scratch, "shared"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
