"""Compare every query that has a SQL equivalent against DuckDB on typical and edge-case input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.catalog import SQL_BY_QUERY
from tests.support import assert_same_table, run_duckdb


@pytest.fixture(scope="module")
def results(request, spark, awkward):
    """Yield a future per selected query, run concurrently because each leaves most cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query):
        return query(spark, awkward).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, results, awkward):
    expected = run_duckdb(awkward, SQL_BY_QUERY[query])
    assert len(expected) > 0
    assert_same_table(results[query].result(), expected)
