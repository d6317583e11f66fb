"""Shared fixtures: one local session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from macroseries.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="macroseries-test-")
    session = build_session("local[4]", "macroseries-tests", shuffle_partitions=4,
                            **{"spark.checkpoint.dir": os.path.join(folder, "shared"),
                               "spark.sql.warehouse.dir": os.path.join(folder, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
