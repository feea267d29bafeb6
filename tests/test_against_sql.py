"""Compare each query with its independent DuckDB SQL reference on deliberately corrupted tables."""

import pytest

from tallywright.catalog import QUERIES
from tests.comparing import (
    assert_same_rows,
    precompute_results,
    run_sql,
    cached_statements,
)

SQL_STATEMENT_NAMES = {
    name: statement_name
    for name in QUERIES
    for statement_name in (name, f"{name}_figures")
    if statement_name in cached_statements()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_dir):
    def compare(name):
        result = QUERIES[name](spark, rough_dir)
        expected = run_sql(cached_statements()[SQL_STATEMENT_NAMES[name]], rough_dir)
        assert expected.num_rows > 0
        assert_same_rows(
            (
                result
                if SQL_STATEMENT_NAMES[name] == name
                else result.select(*expected.column_names)
            ),
            expected,
        )

    yield from precompute_results(request, compare)


@pytest.mark.parametrize("name", SQL_STATEMENT_NAMES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
