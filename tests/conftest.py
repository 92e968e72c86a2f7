"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from settlebook.session import build_session
from settlebook.sources.folders import Folder
from settlebook.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "4g",
        # Tests run a lot of code on small inputs, so the JVM's optimizing JIT only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a half-hour UTC offset with DST to catch any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Allow one retry per task to mimic a cluster.
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def backups(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path / "backups")
