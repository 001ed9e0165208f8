"""Shared fixtures for the Spark session and test data exports."""

import os
from itertools import count
from pathlib import Path

import pytest

from marginkit import build_session
from marginkit.sources.files import Location
from tests import datasets

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark configuration for one test, then restore it."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def realistic(data_dir):
    """An export of 1,000 accounts with typical data quality issues."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir):
    """An export with enough accounts to evaluate a model."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return datasets.write_export(
        tmp_path_factory.mktemp("awkward"), datasets.edge_case_tables(1)
    )


@pytest.fixture(scope="session")
def clean(tmp_path_factory):
    return datasets.write_export(
        tmp_path_factory.mktemp("clean"), datasets.clean_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return datasets.write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def export(tmp_path_factory):
    """A factory that writes tables (lists of dicts) to a new export and returns its directory."""
    return lambda tables: datasets.write_export(
        tmp_path_factory.mktemp("export"), tables
    )


@pytest.fixture
def target(tmp_path):
    """A temporary path for the target store."""
    return str(tmp_path / "store")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Inject a one-time failure after a job writes its files but before it commits them."""
    original_publish = Location.publish_text

    def inject_failure(commits_allowed=0):
        attempts = count()

        def publish_or_fail(location, text):
            if next(attempts) == commits_allowed:
                raise InterruptedError("stopped for the test")
            original_publish(location, text)

        monkeypatch.setattr(Location, "publish_text", publish_or_fail)

    return inject_failure
