"""Shared fixtures: one local Spark session, the test tables folder and DuckDB views over it."""

from __future__ import annotations

import os
import tempfile

import pytest

from basketry.session import build_session
from shop_data import data_root, duck_for

@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="basketry-tests-")
    session = build_session(
        "local[4]",
        8,
        **{
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="basketry-case-")
