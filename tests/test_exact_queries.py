"""Tests that each exact query matches its DuckDB SQL or pure-Python reference implementation."""

import pytest

from tests import brute_force
from tests.support import assert_same_rows
from trackmill.registry import all_queries, get_reference_sql

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(tables, name):
    assert_same_rows(tables.run(QUERIES[name]), tables.by_sql(QUERIES[name]))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(brute_force, name)]
)
def test_query_matches_brute_force(tables, name):
    assert_same_rows(tables.run(QUERIES[name]), getattr(brute_force, name)(tables))


def test_reference_results_are_non_empty_on_handmade_tables(handmade):
    for name, query in QUERIES.items():
        if get_reference_sql(query):
            assert handmade.by_sql(query), name
        elif hasattr(brute_force, name):
            assert list(getattr(brute_force, name)(handmade)), name
