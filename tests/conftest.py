import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nightrate.operators import execution, joins
from nightrate.session import build_session
from tests.awkward import write_edge_case_tables
from tests.runs import run_jobs_concurrently

_SETTINGS = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", _SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    """Return a directory containing the tiny dataset plus edge-case rows."""
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def run_jobs(spark, tmp_path_factory):
    """Return a function that runs the named jobs on one dataset, each with its own output folder."""
    return lambda data_dir, names: run_jobs_concurrently(
        spark, data_dir, names, tmp_path_factory.mktemp("outputs")
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths on small inputs: multiple partitions, salting and no broadcast joins."""
    monkeypatch.setattr(execution, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
