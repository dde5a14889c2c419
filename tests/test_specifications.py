"""Test every query and report that has an exact result against its SQL specification."""

import pytest

from tests.support import assert_matches_sql
from tillscope.queries import QUERIES
from tillscope.sources import typed
from tillscope.specification import get_sql_statement, with_typed_tables

EXACT_QUERIES = [name for name, query in QUERIES.items() if get_sql_statement(query)]


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def data_dir(request, data_dirs):
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return data_dirs[request.param]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_specification(spark, data_dir, name):
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, data_dir), data_dir, with_typed_tables(get_sql_statement(query))
    )
