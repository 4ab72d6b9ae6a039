"""Test that each query with a SQL equivalent returns exactly the same result as that SQL in DuckDB."""

from pathlib import Path

import pytest

from rulesieve import queries
from rulesieve.queries.catalogue import all_queries
from rulesieve.queries.equivalent_sql import load_equivalent_sql
from tests.helpers import rows, run_equivalent_sql

QUERIES_WITH_SQL = [
    query for query in all_queries().values() if load_equivalent_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_query_matches_equivalent_sql(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    expected_columns, expected_rows = run_equivalent_sql(query, data_dir)
    result = query(spark, data_dir)
    assert result.columns == expected_columns
    assert rows(result) == expected_rows
