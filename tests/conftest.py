"""Shared fixtures for the Spark session and the test site datasets."""

import os

import pyarrow.parquet as pq
import pytest

from chartloom.operators.skew import LARGE_GROUP_SETTING
from chartloom.session import build_session
from tests import awkward
from tests.brute_force import ExpectedResults


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_tasks(configure):
    """Lower the large-group threshold so the test site's long encounter counts as skewed."""
    configure({LARGE_GROUP_SETTING: "40"})


@pytest.fixture(scope="session")
def site(tmp_path_factory):
    return awkward.write_site(
        tmp_path_factory.mktemp("site"), awkward.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def expected(site):
    return ExpectedResults(site)


@pytest.fixture(scope="session")
def site_of(tmp_path_factory):
    """Factory that writes a site and returns its ``ExpectedResults``; tables are in ``folder``."""
    return lambda **tables: ExpectedResults(
        awkward.write_site(tmp_path_factory.mktemp("site"), tables)
    )


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory):
    return awkward.write_site(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample():
    """Return a function that maps a scale factor such as "sf0.01" to its sample data directory."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture
def table(spark, tmp_path_factory):
    """Factory that builds a DataFrame from tuples using the named input table's schema."""

    def build_df(name, rows):
        path = str(tmp_path_factory.mktemp(name) / "rows.parquet")
        pq.write_table(awkward.build_arrow_table(name, rows), path)
        return spark.read.parquet(path)

    return build_df


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
