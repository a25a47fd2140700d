"""Helpers for collecting Spark results as Python values and comparing them with DuckDB results."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from smeltery import schemas
from smeltery.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(rows) -> list[tuple]:
    def sort_key(value) -> tuple:
        return (
            value is not None,
            float(f"{value:.8g}") if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point error caused by summation order."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query result."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
