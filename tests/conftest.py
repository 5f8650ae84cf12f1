"""Shared fixtures: one local Spark session and fresh folders."""

from __future__ import annotations

import tempfile

import pytest

from ordernest.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.driver.memory": "8g"}
    session = build_session("local[4]", "ordernest-tests", shuffle_partitions=8, extra_conf=extra)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ordernest-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="ordernest-test-", dir="/tmp")
