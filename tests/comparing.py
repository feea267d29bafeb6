"""Helpers for comparing Spark results with equivalent DuckDB SQL queries."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tallywright import crosscheck
from tallywright.sources.schemas import NESTED_LISTS, SOURCES

RAW_TABLES = [name for name in SOURCES if name not in NESTED_LISTS]

cached_statements = cache(crosscheck.statements)


def read_sql_file(name: str) -> str:
    """Return a single SQL file without its dependencies, for tests that supply the input tables."""
    return crosscheck.load_sql_queries()[name]


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in RAW_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_named_sql(name: str, data_dir: str | Path) -> list[dict]:
    """Run one of the package's SQL statements by name and return its rows."""
    return run_sql(cached_statements()[name], data_dir).to_pylist()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            value
            for value, field in zip(row, table.schema, strict=True)
            if field.type != pa.float64()
        ]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    return sorted(zip(*table.to_pydict().values(), strict=True), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    for got, want in zip(actual.schema, expected.schema, strict=True):
        assert (
            pa.types.is_nested(want.type) or got.type == want.type
        ), f"{got} is not {want}"
    for got, want in zip(_sorted_rows(actual), _sorted_rows(expected), strict=False):
        assert got == want or all(
            map(_values_match, got, want)
        ), f"{actual.column_names}\n{got}\nis not\n{want}"
    assert actual.num_rows == expected.num_rows


def precompute_results(
    request: pytest.FixtureRequest, task: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit ``task`` for the ``name`` parameter of each selected test using the fixture; yield the futures by name.

    Tasks run concurrently because a single query on tiny tables uses only one or two cores.
    """
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    names = [
        test.callspec.params["name"]
        for test in module_tests
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(task, name) for name in names}
        pool.shutdown(cancel_futures=True)
