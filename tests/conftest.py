"""Shared fixtures: the Spark session, the datasets for query tests, and a cache of query results."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from floorglow.session import build_session
from floorglow.sources.tables import Tables
from tests.support.dataset import Dataset
from tests.support.odd_rows import make_edge_case_rows
from tests.support.tables import write_tables

EDGE_CASE_DATASET = "sf0.001+odd"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=EDGE_CASE_DATASET,
        help="Folder inside TEST_DATA_DIR to check the queries on; by default sf0.001 with hand-made odd rows added.",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "floorglow-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # The optimising JIT compiler is not worth its overhead on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Query planning dominates runtime on tiny inputs. Sessions from newSession() do not inherit these overrides.
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def dataset(spark, request, tmp_path_factory):
    data_root = Path(os.environ["TEST_DATA_DIR"])
    dataset_name = request.config.getoption("--tables")
    if dataset_name == EDGE_CASE_DATASET:
        tables_dir = write_tables(
            tmp_path_factory.mktemp("tables"),
            make_edge_case_rows(),
            added_to=data_root / "sf0.001",
        )
    else:
        tables_dir = str(data_root / dataset_name)
    with Dataset(spark.newSession(), tables_dir) as loaded_dataset:
        yield loaded_dataset


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that builds input tables from lists of rows. Unspecified tables are empty."""
    return lambda **rows_by_table: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def no_broadcast(spark):
    """Return a session in which every lookup table is treated as too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
