"""Shared fixtures: one local Spark session and the folders of test feeds."""

from __future__ import annotations

import os
import tempfile

import pytest

from storepulse.session import local_session


def data_dir(scale: str) -> str:
    """Folder of feeds at one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="storepulse-tests-")
    session = local_session(
        extra={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="storepulse-out-")
