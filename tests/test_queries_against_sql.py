"""Check every query that has a SQL equivalent against DuckDB."""

import pytest

from tests.catalogue import QUERIES, SQL
from tests.compare import assert_same_table, run_sql


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_query_matches_reference_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    expected = run_sql(tables_dir, SQL[name])
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, tables_dir), expected)
