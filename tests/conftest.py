"""Shared fixtures: one local Spark session with tiny split thresholds, so the
skew paths (hot keys, split groups, chunked copies) run on small inputs."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidemark.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidemark-tests-", dir="/tmp")
    s = local_session(
        app="tidemark-tests",
        shuffle_partitions=8,
        extra={
            "tidemark.skew.rowsPerTask": "40",
            "tidemark.skew.maxSalts": "8",
            "tidemark.warehouse": f"{scratch}/warehouse",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
        },
    )
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
