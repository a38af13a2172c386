"""Helpers for comparing Spark results with expected rows from DuckDB or plain Python."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Maps Spark type names to DuckDB type names where they differ.
_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "binary": "BLOB",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timezone-aware timestamps."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    return value


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
            if type(a) is type(b) is float
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def assert_rows_equal(
    result: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating floating-point rounding error."""
    actual = collect_rows(result) if isinstance(result, DataFrame) else result
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_value, row)) for row in rows)
        for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    message = f"{len(extra)} unexpected, as {extra[:3]}; {len(missing)} missing, as {missing[:3]}"
    assert len(extra) == len(missing), message
    for row in extra:
        approx_match = next(
            (candidate for candidate in missing if _rows_approx_equal(row, candidate)),
            None,
        )
        assert approx_match is not None, message
        missing.remove(approx_match)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == list(expected.columns)
        assert_rows_equal(df, expected.fetchall())
        actual_types = {
            name: _SQL_TYPES.get(dtype, dtype.upper()) for name, dtype in df.dtypes
        }
        expected_types = zip(actual_types, map(str, expected.types), strict=True)
        mismatches = {
            name: (actual_types[name], dtype)
            for name, dtype in expected_types
            if actual_types[name] != dtype
        }
        assert not mismatches, f"types differ: {mismatches}"
