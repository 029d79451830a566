"""Shared fixtures: one local Spark session, the test-data folder, scratch stores."""

from __future__ import annotations

import os
import sys
import tempfile
import time
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

os.environ["TZ"] = "UTC"
time.tzset()
# Python workers inherit this, so test helpers named by module path import there too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (str(ROOT), os.environ.get("PYTHONPATH", "")) if p)


@pytest.fixture(scope="session")
def spark():
    from msgflow.session import local_session

    ckpt = tempfile.mkdtemp(prefix="msgflow-test-ckpt-")
    session = local_session("msgflow-tests", cores=4, **{"spark.checkpoint.dir": ckpt})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def store(tmp_path) -> str:
    """A fresh, empty store root for one test."""
    return str(tmp_path / "store")
