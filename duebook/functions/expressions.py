"""Helpers for using SQL expression strings with the DataFrame API.

Query plans are built with the DataFrame API, and business rules are written as SQL expressions.
Finance analysts can read SQL, and each expression costs one JVM call regardless of length, whereas
every ``Column`` operator costs about a dozen. Always interpolate values with ``literal``, and
column names from outside the library with ``identifier``.
"""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr


def identifier(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces and keywords."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | date) -> str:
    """Format a Python value as a SQL literal. A ``datetime`` becomes a ``TIMESTAMP_NTZ``."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value}D" if isinstance(value, float) else str(value)


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate. It evaluates to null if the value is null."""
    in_list = ", ".join(map(literal, choices))
    return (
        f"({value} IN ({in_list}))" if in_list else f"IF({value} IS NULL, NULL, false)"
    )


def array_literal(values: Iterable[str | int]) -> str:
    """Format the values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def nth(position: str, values: Iterable[str | int]) -> str:
    """Return the value at a 1-based position, or null if the position is null."""
    # In ANSI mode, plain element_at on a literal array returns the last value for a null position.
    return f"try_element_at({array_literal(values)}, {position})"


def null_safe_flag(condition: str) -> str:
    """Convert a condition to a non-nullable flag, treating null as false."""
    return f"coalesce({condition}, false)"


def first_match(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from (condition, result) pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the input columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = ", ".join(
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")
