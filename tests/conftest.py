"""Shared fixtures: one local Spark session and the test catalog folders."""

from __future__ import annotations

import os

import pytest

from catalog_analytics.session import build_session

from oracle import data_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "catalog_analytics_tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
