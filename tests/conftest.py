"""Shared Spark session and network dataset fixtures."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hydrospark.plans.network import Network
from hydrospark.session import build_session
from hydrospark.sources.warehouse import Warehouse
from tests.made_up import generate_edge_case_tables, write_network

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Jobs on tiny inputs finish long before the optimising JIT compiler would pay off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def realistic_dir() -> str:
    """Return the path to two years of data for a small network."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def half_year_dir() -> str:
    """Return the path to six months of data for a tiny network."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a synthetic dataset with ties, boundary values, duplicates and malformed values."""
    return write_network(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset whose tables are all empty."""
    return write_network(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def awkward(spark: SparkSession, awkward_dir: str) -> Network:
    return Network(spark, awkward_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def busy_spark(spark: SparkSession) -> SparkSession:
    """Create a session that partitions by data size, not core count, as Spark does at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return session
