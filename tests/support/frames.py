"""Helpers for comparing DataFrames and inspecting query plans."""

from __future__ import annotations

import io
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from cleansheet.crosscheck import load_duckdb_queries, prepend_definitions

# Compatible Spark types for each DuckDB type. DuckDB widens the results of integer computations.
_SPARK_TYPES = {
    **{name: {name} for name in ("boolean", "date", "decimal", "double")},
    "integer": {"int"},
    "bigint": {"int", "bigint"},
    "hugeint": {"bigint"},
    "timestamp": {"timestamp_ntz"},
    "varchar": {"string"},
}


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles are compared to 11 significant digits."""
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}\nmissing: {list(expected_rows - actual_rows)[:3]}"


def assert_table(result: DataFrame, types: str, *rows: tuple) -> None:
    """Assert that ``result`` has the given column types and rows. ``bigint*3`` means three bigint columns."""
    type_specs = (spec.partition("*") for spec in types.split())
    assert [dtype for _, dtype in result.dtypes] == [
        dtype for dtype, _, count in type_specs for _ in range(int(count or 1))
    ]
    assert_same_rows(result, rows)


def assert_matches_sql(result: DataFrame, name: str, source: str | Path) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query ``name``."""
    expected = _connect(source).sql(load_duckdb_queries()[name])
    assert result.columns == list(expected.columns)
    for (column, spark_type), duckdb_type in zip(result.dtypes, expected.types):
        assert (
            spark_type.partition("(")[0] in _SPARK_TYPES[duckdb_type.id]
        ), f"{column} is {spark_type}, not {duckdb_type}"
    assert_same_rows(result, expected.fetchall())


def query(source: str | Path, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the tables in ``source``, with the shared definitions available."""
    return _connect(source).sql(prepend_definitions(statement)).fetchall()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame, column: str) -> int:
    """Count the shuffles in the physical plan whose input includes ``column``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return sum(
        f"{column}#" in inputs
        for inputs in re.findall(r"\) Exchange\nInput (.*)", plan.getvalue())
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _connect(source: str | Path):
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _to_multiset(rows: DataFrame | Iterable) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            f"{value + 0:.10e}" if isinstance(value, float) else value for value in row
        )
        for row in rows
    )
