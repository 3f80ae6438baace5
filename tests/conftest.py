"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from driftmark.operators.lookup import BROADCAST_SETTING
from driftmark.session import local_session
from driftmark.sources.store import Store
from tests.made_up_tables import write_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A Spark session with a non-UTC time zone, to expose any time zone dependence."""
    session = local_session()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given_dir() -> str:
    """Path to the shared test tables at a scale factor suitable for most tests."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to the shared test tables at a scale factor large enough for sketch compression and model training."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small tables with nulls, duplicates, hot keys and edge-case values."""
    return write_tables(tmp_path_factory.mktemp("odd"), size=400)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to empty versions of all tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture
def store(spark: SparkSession) -> Store:
    """A store backed by an empty output schema."""
    return Store.scratch(spark, "test")


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Make every broadcast size check fail, forcing the large-data code paths."""
    spark.conf.set(BROADCAST_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_SETTING)
