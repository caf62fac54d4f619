"""Test that queries match their reference SQL and handle empty tables."""

import pytest

from tests.comparison import assert_same_rows, run_duckdb_query
from viewlens import catalog
from viewlens.plain_sql import get_query_sql

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


def assert_matches_sql(spark, name, folder):
    query = QUERIES[name]
    result_df = query(spark, folder)
    expected = run_duckdb_query(get_query_sql(query), folder)
    assert_same_rows(result_df.toArrow(), expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    return len(expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name, data_dir, sample_dir):
    row_count = assert_matches_sql(spark, name, data_dir)
    assert row_count > 0 or data_dir != sample_dir


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_empty_tables(spark, name, empty_dir):
    assert_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_on_empty_tables(spark, name, empty_dir):
    assert QUERIES[name](spark, empty_dir).collect() == []
