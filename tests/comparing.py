"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in an in-process DuckDB with the raw tables registered as views."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(query).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples, preserving their order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the SQL query's output."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert _columns(actual) == _columns(expected)
    assert_rows(actual, rows_of(expected))


def assert_rows(
    result: DataFrame | pa.Table, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    actual = sorted(rows_of(result), key=_sort_key)
    expected = (
        rows_of(expected) if isinstance(expected, DataFrame) else map(tuple, expected)
    )
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:9]}"
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_cells_match, zip(row, expected_row, strict=True))
        ), f"{row} != {expected_row}"


def _cells_match(pair: tuple) -> bool:
    actual, expected = pair
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(cell, float) else repr(cell) for cell in row]
    return non_float_key, [round(cell, 9) for cell in row if isinstance(cell, float)]


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]
