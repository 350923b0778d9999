"""Top-N and latest-record selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duebook.functions.expressions import derive


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their 1-based row number as ``place``.

    ``order_by`` is a SQL ``ORDER BY`` list. Spark applies the limit in each input partition before
    the shuffle, so a hot group sends only a few rows per partition to its task.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return derive(df, place=row_number).where(f"place <= {limit}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``sequence_columns`` values."""
    order_by = ", ".join(f"{column} DESC" for column in sequence_columns)
    return top_n_per_group(df, keys, order_by, limit=1).drop("place")
