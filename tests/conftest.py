"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from helpsift.plans.tables import Tables
from helpsift.session import local_session, session_settings
from helpsift.sources.scratch import release_scratch
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    session = local_session(4, {"spark.sql.session.timeZone": "Pacific/Chatham"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    release_scratch(session)


@pytest.fixture(scope="session")
def samples_folder() -> Path:
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark: SparkSession, samples_folder: Path) -> Tables:
    """Return the sample dataset with 5,000 training reviews."""
    return Tables(spark, str(samples_folder / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Tables:
    """Create a small synthetic dataset with nulls, duplicates, skewed keys and edge-case text."""
    return Tables(
        spark,
        made_up.write_tables(
            tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
        ),
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Tables:
    """Create a dataset of empty tables."""
    return Tables(
        spark,
        made_up.write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(made_up.SCHEMAS, [])
        ),
    )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the code paths for large data."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
