"""Helpers for comparing a job's result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(query: str, tables_dir: str) -> pa.Table:
    """Run a query in DuckDB with the Parquet tables in `tables_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query: str, tables_dir: str) -> None:
    """Assert that the result matches the query's columns, types and rows, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(query, tables_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_rows(actual), _rows(expected))


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal as multisets, comparing floats within `TOLERANCE`."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(map(_is_close, got, wanted)), f"{got} is not {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _rows(table: pa.Table) -> list[tuple]:
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> tuple:
    exact = [
        "" if value is None or isinstance(value, float) else repr(value)
        for value in row
    ]
    floats = [f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row]
    return (exact, floats)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return got == wanted
