"""Helpers for comparing Spark results with expected rows from DuckDB or plain Python."""

import math

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a data folder and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def collect_sorted_rows(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples in a deterministic order."""
    columns = (column.to_pylist() for column in result.toArrow().columns)
    return sort_rows(zip(*columns))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(result: DataFrame, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = collect_sorted_rows(result)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert result.dtypes == expected_dtypes, f"{result.dtypes} is not {expected_dtypes}"
    assert_rows_equal(result, expected_rows)
