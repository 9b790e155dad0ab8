"""Helpers for comparing a job's result with reference SQL run on the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from cartwright.sql import load_job_sql


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            source = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{source}'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Return only the rows from ``run_sql``."""
    return run_sql(statement, data_dir)[1]


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by their non-float values with nulls first."""

    def sort_key(row):
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as the job's reference SQL."""
    columns, expected = run_sql(load_job_sql(job_name), data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def _values_match(got, wanted) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, list) and wanted and isinstance(wanted[0], dict):
        return list(map(Row.asDict, got)) == wanted
    if isinstance(got, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return got == wanted
