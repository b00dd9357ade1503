"""Compare every query that has reference SQL with its DuckDB result."""

import pytest

from tests.support import (
    assert_matches_sql,
    submit_for_selected_tests,
    get_reference_sql,
)
from treeledger.operators.ordering import GROUP_LIMIT_SETTING
from treeledger.plans import get_query_registry

QUERIES = get_query_registry()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


def run_selected_queries(request, spark, tables):
    return submit_for_selected_tests(
        request, "name", lambda name: QUERIES[name](spark, tables).toArrow()
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    return run_selected_queries(request, spark, sample)


@pytest.fixture(scope="module")
def on_awkward(request, spark, settings, awkward):
    with settings({GROUP_LIMIT_SETTING: 3}):
        return run_selected_queries(request, spark, awkward)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty):
    return run_selected_queries(request, spark, empty)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(on_sample, sample, name):
    assert_matches_sql(
        on_sample[name].result(), sample, get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_split_groups(on_awkward, awkward, name):
    assert on_awkward[name].result().num_rows > 0
    assert_matches_sql(
        on_awkward[name].result(), awkward, get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(on_empty, name):
    # Only the constraint audit returns rows for empty input.
    assert [
        row
        for row in on_empty[name].result().to_pylist()
        if row.get("checked_rows") != 0
    ] == []
