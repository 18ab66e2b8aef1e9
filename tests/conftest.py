"""Spark session and dataset fixtures used to test every named query."""

import pytest

from tests import odd_tables
from tests.support import (
    LARGE_TABLE_CONF,
    Tables,
    data_folder,
    session_settings,
    start_test_session,
    write_tables,
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="handmade",
        help="sets of tables, with commas: handmade, empty, or the name of a folder in TEST_DATA_DIR",
    )
    parser.addoption(
        "--no-shortcuts",
        action="store_true",
        help="plan as for large tables: no broadcasts, many tasks",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(request):
    session = start_test_session()
    with session_settings(
        session, LARGE_TABLE_CONF if request.config.getoption("no_shortcuts") else {}
    ):
        yield session


@pytest.fixture(scope="session")
def handmade(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("handmade"), odd_tables.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def sample(spark):
    return Tables(spark, data_folder("sf0.01"))


@pytest.fixture(scope="session")
def tables(request, spark, tmp_path_factory):
    if request.param == "handmade":
        return request.getfixturevalue("handmade")
    if request.param == "empty":
        return write_tables(spark, tmp_path_factory.mktemp("empty"), {})
    return Tables(spark, data_folder(request.param))
