"""Shared fixtures: a local Spark session and the stored test tables.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders; it has no default.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from shoplens.session import build_session

# Collected timestamps are converted in the Python process's zone; pin it to
# UTC so they compare with the SQL results.
os.environ["TZ"] = "UTC"
time.tzset()


def tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "shoplens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="shoplens-tests-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{tables_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{tables_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{tables_root()}/odd"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="shoplens-test-run-")
