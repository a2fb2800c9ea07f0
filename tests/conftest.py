"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from paygauge.cluster import build_session
from tests.odd_tables import SCALABLE_TABLES, EdgeCaseTableBuilder, write_tables

settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            # Allow two attempts per task so tests can inject a task failure.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "3",
            # The suite runs thousands of tiny jobs, so compilation and plan string generation dominate runtime.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "10000",
            "spark.sql.ui.explainMode": "simple",
            # Use an unusual offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), EdgeCaseTableBuilder().build())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory where the fixed-size tables are populated and all others are empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        EdgeCaseTableBuilder().build() | {name: [] for name in SCALABLE_TABLES},
    )


@pytest.fixture
def large_table_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans by disabling partition coalescing and automatic broadcast joins."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in options.items():
        spark.conf.set(name, value)
    yield
    for name in options:
        spark.conf.unset(name)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample, edge-case and empty datasets. The edge-case run also uses large-table plans."""
    if request.param == "odd":
        request.getfixturevalue("large_table_plans")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def unmounted(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[Path], str]:
    """Return a function that maps a temporary path to a Hadoop-only URI, simulating HDFS or an object store."""
    base_dir = tmp_path_factory.getbasetemp()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./shared", base_dir.as_uri()
    )
    return lambda path: f"viewfs://tests/shared/{path.relative_to(base_dir)}"
