"""Shared helpers for corpus operators: table reads, row keys, sampling and lookup joins.

A corpus is a DataFrame with an integer ``doc_id``, a ``text`` and any number of other columns.
Operators that return documents nest the input columns in a struct to avoid name collisions.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when, xxhash64

from duebook.functions.expressions import aliased_columns
from duebook.operators.grouping import join_lookup
from duebook.sizing import task_rows

# Identifies a row even when ids are duplicated or null. Only duplicate rows share a key.
ROW_KEY_EXPR = "struct(bigint(doc_id) AS id, xxhash64(text) AS text_hash)"

BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 256


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``base_path``."""
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def fold_index(num_folds: int) -> str:
    """Build a SQL expression that assigns a fold by CRC-32 of ``doc_id``; null if the id is null."""
    return f"crc32(string(doc_id)) % {num_folds}"


def nest_document(docs: DataFrame, /, **expressions: str) -> DataFrame:
    """Nest all columns in a ``document`` struct and add the given expressions as columns."""
    return docs.select(*aliased_columns(document="struct(*)", **expressions))


def unnest_document(df: DataFrame, text: Column | None = None) -> DataFrame:
    """Flatten ``document``, optionally replacing its text. Update any ``n_chars`` if it changes."""
    document = col("document")
    if text is not None:
        df = df.select("document", text.alias("text"))
        schema = df.schema["document"].dataType
        if "n_chars" in schema.names:
            length = F.length("text").cast(schema["n_chars"].dataType)
            when_unchanged = when(expr("text <=> document.text"), document["n_chars"])
            document = document.withField("n_chars", when_unchanged.otherwise(length))
        document = document.withField("text", col("text"))
    return df.select(document.alias("document")).select("document.*")


def sample_texts(docs: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    """Sample the ``limit`` candidates with the lowest ``doc_id`` hashes and join their ``text``.

    Candidate ids must be unique. Sampling uses only the ids, so only the sampled texts are
    shuffled. If several texts share an id, the lexicographically largest is used.
    """
    sampled_df = (
        candidates.where("doc_id IS NOT NULL").orderBy(xxhash64("doc_id")).limit(limit)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_df), "doc_id")
        .groupBy(*sampled_df.columns)
        .agg(*aliased_columns(text="max(text)"))
    )


def attach(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    entries: str = "count(*)",
) -> DataFrame:
    """Join full-text rows to a narrow, materialized lookup table with one row per join key.

    ``entries`` is an aggregate expression for the lookup table's size. If the table fits in one
    task, it is broadcast to avoid shuffling the texts. Otherwise both sides are shuffled, with hot
    keys salted.
    """
    if (lookup_df.selectExpr(entries).first()[0] or 0) <= task_rows(df.sparkSession):
        return df.join(broadcast(lookup_df), list(keys), how)
    return join_lookup(df, lookup_df, keys, how)


def use_small_batches(spark: SparkSession) -> None:
    """Set the Arrow batch size to ``BATCH_ROWS`` unless the session already configures one.

    Each batch is copied several times off-heap on its way to Python, which takes hundreds of
    megabytes at Spark's default size. The setting does not affect results.
    """
    if spark.conf.get(BATCH_ROWS_SETTING, None) is None:
        spark.conf.set(BATCH_ROWS_SETTING, BATCH_ROWS)


def let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates ``value`` once and binds it to ``name`` in ``body``.

    Spark does not eliminate common subexpressions inside lambdas, so it would otherwise recompute
    the value for each element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def lower_ascii(text: str) -> str:
    """Build a SQL expression that lowercases only the ASCII letters A-Z."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
