"""Shared fixtures: the Spark session and the input datasets for job comparison tests."""

import os
from contextlib import chdir
from pathlib import Path

import pytest

from docloom.session import (
    CHECKPOINT_DIR_CONF,
    DEFAULT_TASK_ROWS,
    TASK_ROWS_CONF,
    build_session,
)
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import settings, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="comma-separated folders under TEST_DATA_DIR to compare on",
    )
    parser.addoption(
        "--odd-seed",
        type=int,
        default=7,
        help="another seed gives other hand-made tables",
    )


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            ["handmade", *metafunc.config.getoption("tables").split(",")],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session configured to expose implicit assumptions about the environment.

    It uses a time zone with daylight saving, disables implicit cross joins, and starts in a directory from which Python
    workers cannot import the package.
    """
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.crossJoin.enabled": "false",
        CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("shared")),
    }
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[8]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory, pytestconfig):
    """Write each edge-case table as two files, so that partial results have to be merged across tasks."""
    tables_dir = tmp_path_factory.mktemp("odd")
    for name, rows in make_edge_case_tables(pytestconfig.getoption("odd_seed")).items():
        for file_rows in (rows[::2], rows[1::2]):
            write_tables(tables_dir, **{name: file_rows})
    return str(tables_dir)


@pytest.fixture
def data_dir(request, spark, odd_dir):
    """Yield the dataset directory. Edge-case tables use a low per-task row limit to exercise the large-group code paths."""
    is_edge_case = request.param == "handmade"
    with settings(spark, {TASK_ROWS_CONF: 40 if is_edge_case else DEFAULT_TASK_ROWS}):
        yield (
            odd_dir
            if is_edge_case
            else str(Path(os.environ["TEST_DATA_DIR"]) / request.param)
        )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
