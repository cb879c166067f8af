"""Shared fixtures for the Spark session and temporary test directories."""

import pytest

from jobtrail import Warehouse, build_session
from tests.landing import LandingZone
from tests.support import HOT_KEY_SETTINGS, settings
from tests.tangle import generate_fuzzed_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path):
    """Return an empty telemetry landing zone."""
    return LandingZone(spark, tmp_path / "telemetry")


@pytest.fixture(scope="session")
def tangle(spark, tmp_path_factory):
    """Return a small landing zone of fuzzed telemetry with ties, duplicates, nulls and malformed payloads."""
    landing_zone = LandingZone(spark, tmp_path_factory.mktemp("tangle"))
    landing_zone.land(**generate_fuzzed_tables())
    return landing_zone


@pytest.fixture
def hot_keys(spark):
    with settings(spark, HOT_KEY_SETTINGS):
        yield
