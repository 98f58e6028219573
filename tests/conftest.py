"""Fixtures shared by all tests."""

import os

import pytest

from rookery import schemas
from rookery.session import build_session
from tests.helpers import (
    LARGE_TABLE_CONF,
    add_parquet_file,
    create_arrow_table,
    settings,
)
from tests.odd_tables import EdgeCaseTableGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a DST time zone. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return the directory of the smallest sample tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the directory of sample tables large enough for statistical tests."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Return the directory of the largest sample tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Create a directory of small tables with nulls, duplicates, ties and boundary values."""
    data_dir = tmp_path_factory.mktemp("odd")
    EdgeCaseTableGenerator(seed=1).write(data_dir, list(schemas.TABLE_SCHEMAS))
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Create a directory in which every table exists but has no rows."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in schemas.TABLE_SCHEMAS:
        add_parquet_file(data_dir, name, create_arrow_table(name, []))
    return str(data_dir)


@pytest.fixture
def free_schemas(spark):
    """On teardown, drop the catalog schemas reserved by a test's persistent warehouse."""
    yield
    for name in ("public", "staging", "marts"):
        spark.sql(f"DROP SCHEMA IF EXISTS {name} CASCADE")


@pytest.fixture(params=["small_tables", "odd_tables"])
def folder(request, spark):
    """Provide the sample tables, then the edge-case tables planned as too large to broadcast."""
    with settings(spark, LARGE_TABLE_CONF if request.param == "odd_tables" else {}):
        yield request.getfixturevalue(request.param)
