"""Helpers for collecting and comparing Spark and DuckDB results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def to_multiset(table: DataFrame | pa.Table | list, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to nine decimal places."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(
            *[table[name].to_pylist() for name in columns or table.column_names]
        )
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in table
    )


def assert_rows(table: DataFrame, expected: list[tuple], *columns: str) -> None:
    """Assert that the table (or the given columns) has exactly the expected rows, in any order."""
    actual_rows = to_multiset(table, *columns)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert actual_rows == expected_rows, f"unexpected: {unexpected}; missing: {missing}"


def connect(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``input_dir``."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def query(input_dir: str | Path, statement: str) -> list[tuple]:
    return connect(input_dir).execute(statement).fetchall()


def assert_matches_sql(table: DataFrame, input_dir: str | Path, statement: str) -> int:
    """Assert that the table's columns and rows match the SQL result, and return the row count."""
    expected = connect(input_dir).sql(statement).to_arrow_table()
    assert table.columns == expected.column_names
    assert_rows(table, list(to_multiset(expected).elements()))
    return expected.num_rows


def physical_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()
