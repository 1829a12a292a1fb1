"""Tests that each query with a SQL equivalent returns the same rows as that SQL, on generated and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadsift.queries import catalog
from loadsift.queries.sql import build_statement, list_statement_names
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def results(request, spark, tables_dir):
    """Run the selected queries concurrently, since on small tables they spend most of their time waiting."""

    def run_query(name: str):
        return catalog()[name](spark, tables_dir).toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in catalog() if name in list_statement_names()]
)
def test_query_matches_reference_sql(results, sql, name):
    expected = sql.sql(build_statement(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
