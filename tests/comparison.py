"""Compare Spark query results against the equivalent DuckDB SQL."""

import math
from collections import Counter
from pathlib import Path

import duckdb

from duebook.duckdb_sql import load_equivalent_sql

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(folder):
    """Open an in-process DuckDB connection with the ledger tables registered as views."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("ap_*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def assert_matches_sql(query, spark, folder):
    """Assert that a query and its DuckDB SQL return the same schema and rows, ignoring row order."""
    result = query(spark, str(folder))
    with connect_duckdb(folder) as connection:
        expected = connection.sql(load_equivalent_sql(query))
        expected_types = [
            _SPARK_TYPE_NAMES.get(name := str(t).lower(), name) for t in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    unexpected = sorted((actual - expected).elements(), key=_non_float_key)
    missing = sorted((expected - actual).elements(), key=_non_float_key)
    assert len(unexpected) == len(
        missing
    ), f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"
    for got, wanted in zip(unexpected, missing, strict=True):
        assert all(map(_close, got, wanted)), f"got {got}, expected {wanted}"


def _non_float_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-14)
    return got == wanted
