"""Shared fixtures."""

import pytest

from curbcast.plans.project import Project
from curbcast.session import session_builder
from curbcast.sources.files import Location
from tests import odd_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    """Yield a local session in a daylight saving time zone to expose time zone dependence."""
    session = (
        session_builder("curbcast-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path):
    """Return the location of an empty temporary directory."""
    return Location(spark, str(tmp_path))


@pytest.fixture
def project(spark, tmp_path):
    """Return an empty project."""
    return Project(spark, str(tmp_path / "project"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a directory of small input tables with ties, edge cases and malformed records."""
    path = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.generate_tables().items():
        odd_tables.write_table(name, rows, path / f"{name}.parquet")
    return str(path)
