"""Helpers for comparing a DataFrame with expected rows or a SQL query result."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shelfcast.sources.schemas import TABLE_SCHEMAS

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query over the input tables and return its rows."""
    return connect_duckdb(data_dir).execute(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows of a DataFrame as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `df.explain` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame matches the column names, types and rows of a DuckDB query result."""
    result = connect_duckdb(data_dir).execute(query)
    duckdb_dtypes = [(name, str(dtype)) for name, dtype, *_ in result.description]
    expected_dtypes = [
        (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in duckdb_dtypes
    ]
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(df, result.fetchall())


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
