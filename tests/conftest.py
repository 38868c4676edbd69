"""Shared fixtures: one local Spark session and the folder of sample tables."""

from __future__ import annotations

import os

import pytest

from vaultspark.session import local_session


@pytest.fixture(scope="session")
def spark():
    yield local_session(cores=4, shuffle_partitions=4, app="vaultspark-tests")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"
