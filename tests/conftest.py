"""Shared fixtures: a local session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from threatlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="threatlens-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4", "spark.threatlens.readPartitions": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="threatlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["odd", "sf0.01"])
def tables(request, data_root) -> str:
    return str(data_root / request.param)
