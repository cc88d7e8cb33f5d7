"""Helpers for comparing DataFrames with expected rows and SQL definitions."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "order_lines",
    "pos_lines",
    "stores",
    "products",
    "order_exports",
    "match_reviews",
)
SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the selected columns, as sorted tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_row_sort_key,
    )


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(df)
    expected = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else sorted(expected, key=_row_sort_key)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's schema and rows match the result of a SQL query."""
    result = connect_duckdb(data_dir).execute(sql)
    duckdb_types = [
        (name, str(dtype).lower()) for name, dtype, *_ in result.description
    ]
    expected_types = [
        (name, SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in duckdb_types
    ]
    assert df.dtypes == expected_types, f"got {df.dtypes}, expected {expected_types}"
    expected = result.fetchall()
    assert expected, "the input gives this query no rows, so it would go untested"
    assert_rows_equal(df, expected)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
