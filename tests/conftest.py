"""Shared Spark session and data folders for the tests.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from vitrine.session import build_session


def data_dir(scale: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1) or the 'odd' folder next to them."""
    base = os.environ["TEST_DATA_DIR"]
    if scale == "odd" and not os.path.isdir(os.path.join(base, scale)):
        return os.path.join(os.path.dirname(base.rstrip("/")), scale)
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "vitrine-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    })
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-tests-"))
    yield s


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="vitrine-test-")
