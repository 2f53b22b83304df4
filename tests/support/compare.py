"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from stagewise.sources.tables import INPUT_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types, strict=True))
    assert_same_rows(df, fetch_sql_rows(data_dir, sql))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order. Doubles are compared with a tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=False)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; got {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[list[str], list[str]]:
        doubles = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
        return [
            "" if isinstance(value, float) else repr(value) for value in row
        ], doubles

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
