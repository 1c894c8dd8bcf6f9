"""Shared fixtures for the Spark session and the source tables."""

import os
from pathlib import Path

import pytest

from starloom.operators import bundles
from starloom.session import build_session
from starloom.sources.order_system import Sources
from starloom.sources.scratch import Scratch
from starloom.sources.store import TableStore
from tests.odd_rows import generate_edge_case_tables
from tests.support import make_customer, product, write_source_tables

JVM_OPTIONS = (
    "-Xmx4g",
    # Use a daylight saving time zone that differs from the session's.
    "-Duser.timezone=America/New_York",
    # Test jobs are short, so the optimising JIT compiler would cost more time than it saves.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        # Use a daylight saving time zone; results must not depend on it.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    os.environ["_JAVA_OPTIONS"] = " ".join(JVM_OPTIONS)
    # Retry failed tasks, as a cluster would.
    session = build_session("local[8,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a source folder with nulls, duplicates, ties, extreme values and late-arriving rows."""
    return write_source_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
    )


@pytest.fixture
def make_sources(spark, tmp_path_factory):
    """Build ``Sources`` from lists of rows keyed by table name. Omitted tables are empty."""

    def make(**tables):
        return Sources.from_parquet(
            spark, write_source_tables(tmp_path_factory.mktemp("source"), tables)
        )

    return make


@pytest.fixture
def run_query(spark, tmp_path_factory):
    """Run a predefined query on lists of rows, defaulting to one product and one customer."""

    def run(query, **tables):
        tables = {
            "products": [product()],
            "customer_accounts": [make_customer()],
        } | tables
        return query(
            spark, write_source_tables(tmp_path_factory.mktemp("source"), tables)
        )

    return run


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def bulk(monkeypatch):
    """Lower the thresholds so small inputs use the same bundled, bucketed shuffle as large ones."""
    monkeypatch.setattr(bundles, "MIN_BUNDLED_ROWS", 1)
    monkeypatch.setattr(bundles, "ROWS_PER_BUCKET", 100)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small inputs span partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
