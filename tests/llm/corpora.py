"""Helpers for building small synthetic test corpora."""

import random
from itertools import product

import pyarrow as pa

_SYLLABLES = "ka lo mi ren sto vu dé pha".split()
VOCABULARY = [
    "".join(parts) for count in (1, 2, 3) for parts in product(_SYLLABLES, repeat=count)
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = """
    document row_key kept copies count score leaks spans size hash source_key threshold target
    host path rule verdict terms page_key shared variant node n_words fingerprint `a.b`
""".split()


def random_prose(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(spark, column_names, rows):
    """Create a DataFrame from tuples. Columns are strings, except int64 ``*_id`` and ``quality``."""
    types = {
        name: pa.int64() if name.endswith("_id") or name == "quality" else pa.string()
        for name in column_names.split()
    }
    records = [dict(zip(types, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(types)))


def make_documents(spark, rows):
    return table(spark, "doc_id text", list(rows)).repartition(2)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CLASHING_COLUMNS))


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}
