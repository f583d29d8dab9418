"""Compare job output with its reference SQL or other expected rows, ignoring row order."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from viewrank.plain_sql import load_plain_sql, with_shared_ctes
from viewrank.sources.files import table_path
from viewrank.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(table_path(data_dir, table_name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table_name)
    return connection


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the shared CTEs, and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_ctes(query)).fetchall()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _values_match(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-14)
            or math.isnan(a)
            and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a small float tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalize_value,
                data.collect() if isinstance(data, DataFrame) else data,
            ),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row!r}, expected {expected_row!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_equals_sql(actual_df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that a DataFrame matches a DuckDB query's columns and rows. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        columns = expected.columns
        rows = expected.fetchall()
    assert actual_df.columns == columns
    assert_same_rows(actual_df, rows)
    return len(rows)


def assert_job_equals_sql(
    spark: SparkSession, job: Callable, data_dir: str, **options
) -> int:
    """Assert that a job's output matches its reference SQL. Return the row count."""
    return assert_equals_sql(
        job(spark, data_dir, **options), load_plain_sql(job), data_dir
    )
