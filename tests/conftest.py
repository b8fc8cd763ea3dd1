"""Shared fixtures for the Spark session and the source tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from studyclock.operators import keyset, shuffle, skew
from tests.messy import generate_messy_tables
from tests.rows import write_tables

# Disable the optimising JIT compiler: its overhead outweighs the gain on short, small test runs.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone with a DST gap on 2024-03-10 to verify that results are time zone independent.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def make_source(tmp_path_factory):
    """Return a factory that writes rows, keyed by table, to a source directory. Other tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("source"), tables)


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy_rows():
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy(make_source, messy_rows) -> str:
    return make_source(**messy_rows)


@pytest.fixture(scope="session")
def empty(make_source) -> str:
    return make_source()


@pytest.fixture
def rows_per_task(monkeypatch) -> int:
    """Lower the thresholds so a few hundred rows exercise the code paths for large, skewed tables."""
    monkeypatch.setattr(keyset, "MAX_BROADCAST_KEYS", 100)
    monkeypatch.setattr(skew, "CROWDED_ROWS", 20)
    monkeypatch.setattr(shuffle, "ROWS_PER_TASK", 100)
    return shuffle.ROWS_PER_TASK
