"""Shared Spark session and data lake fixtures."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from casemart.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.lakes import write_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        # Use a zone with DST to expose results that depend on the time zone.
        "-Duser.timezone=America/New_York",
        f"-Dderby.system.home={tmp_dir}",
    ]
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("casemart-tests", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure) -> None:
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def small_lake() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_lake() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_lake() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_lake(tmp_path_factory) -> str:
    return write_lake(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory) -> str:
    return write_lake(tmp_path_factory.mktemp("empty"))
