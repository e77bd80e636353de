"""Check that each query with a SQL equivalent returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from foldcensus.queries import get_all_queries, get_sql_statement
from tests.support import LARGE_DATA_CONF, assert_same_rows, changed_settings, run_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_sql_statement(query)]


def run_selected_queries(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    with changed_settings(spark, LARGE_DATA_CONF):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_tables(sample_runs, sample_dir, name):
    actual = sample_runs[name].result()
    assert len(actual) > 0
    assert_same_rows(actual, run_sql(sample_dir, get_sql_statement(QUERIES[name])))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_case_tables(awkward_runs, awkward_dir, name):
    actual = awkward_runs[name].result()
    assert len(actual) > 0
    assert_same_rows(actual, run_sql(awkward_dir, get_sql_statement(QUERIES[name])))


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(empty_runs, empty_dir, name):
    actual = empty_runs[name].result()
    if name in QUERIES_WITH_SQL:
        assert_same_rows(actual, run_sql(empty_dir, get_sql_statement(QUERIES[name])))
    else:
        assert len(actual) == 0
