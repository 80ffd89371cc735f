"""Test every catalog query against its reference SQL and on empty tables."""

import pytest

from roadflow.plans.catalog import all_queries, get_query_sql
from tests.support import assert_same_table, run_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]


@pytest.mark.parametrize("folder", ["odd", "sample"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(result, folders, name, folder):
    expected = run_sql(folders[folder], get_query_sql(QUERIES[name]))
    assert expected.num_rows > 0
    assert_same_table(result, expected)


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(result, name, folder):
    fixed_row_counts = {"level_confusion_matrix": 121, "tune_model_penalty": 3}
    assert result.num_rows == fixed_row_counts.get(name, 0)
