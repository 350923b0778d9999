"""Exact similarity self-join for strings within a Levenshtein distance of two."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duebook.functions.expressions import derive, aliased_columns
from duebook.operators.grouping import SkewAwareGrouping
from duebook.sources.scratch import materialize

MAX_EDITS = 2

# Possible alignments of a string with a candidate of equal or shorter length: the length
# difference, and how far the first edit shifts the substring between the two edits.
_ALIGNMENTS = [
    (length_diff, shift)
    for length_diff in range(MAX_EDITS + 1)
    for shift in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(shift) + abs(length_diff - shift) <= MAX_EDITS
]
_EXACT_ALIGNMENTS = [(0, 0)]


def find_edit_distance_pairs(df: DataFrame, block: Sequence[str]) -> DataFrame:
    """Find row pairs with different ``id``, equal blocking keys and ``text`` within two edits.

    Returns ``id_a`` < ``id_b`` and the minimum ``distance`` between their rows. Nulls never match.

    Only rows that share a signature are compared. Each string is split into chunks. Two edits alter
    at most two chunks, so the rest appear in any match. Each way of omitting two chunks yields a
    signature, so there are no false negatives. More chunks make signatures more selective but also
    more numerous, so the chunk count grows by one for every tenfold increase in block size.
    """
    df = df.dropna(subset=list(block))
    candidates = materialize(
        SkewAwareGrouping.measure(df, *block)
        .with_aggregates(df, block_rows="count(*)")
        .where("block_rows > 1 AND id IS NOT NULL AND text IS NOT NULL")
        .distinct()
        .transform(
            derive,
            size="length(text)",
            chunks=f"{MAX_EDITS} + int(log10(block_rows / 2))",
        )
    )
    join_keys = ["signature", *block]
    shorter = _explode_signatures(candidates, _EXACT_ALIGNMENTS).selectExpr(
        *join_keys, "struct(id, text, size) AS a"
    )
    longer = _explode_signatures(candidates, _ALIGNMENTS).selectExpr(
        *join_keys, "struct(id, text, size) AS b"
    )
    # Spark's size estimates ignore explode, so without the hint it might broadcast the signatures.
    return (
        shorter.join(longer.hint("merge"), join_keys)
        .where("a.size < b.size AND a.id != b.id OR a.size = b.size AND a.id < b.id")
        .transform(derive, distance=f"levenshtein(a.text, b.text, {MAX_EDITS})")
        .where("distance >= 0")
        .groupBy(
            *aliased_columns(id_a="least(a.id, b.id)", id_b="greatest(a.id, b.id)")
        )
        .agg(*aliased_columns(distance="min(distance)"))
    )


def _explode_signatures(df: DataFrame, alignments: list[tuple[int, int]]) -> DataFrame:
    """Emit one row per ``signature``: a hash of the text before, between and after two omitted chunks."""
    candidate_length = "(size - longer_by)"

    def offset(chunk_index: str) -> str:
        return f"int(({chunk_index}) * {candidate_length} div chunks)"

    prefix = f"substr(text, 1, {offset('one')})"
    middle = f"substr(text, 1 + {offset('one + 1')} + shift, {offset('two')} - {offset('one + 1')})"
    suffix = f"substr(text, 1 + {offset('two + 1')} + longer_by)"
    signature_expr = (
        f"xxhash64({candidate_length}, one, two, {prefix}, {middle}, {suffix})"
    )
    alignment_structs = ", ".join(
        f"struct({length_diff}, {shift})" for length_diff, shift in alignments
    )
    return (
        df.selectExpr("*", "explode(sequence(0, chunks - 2)) AS one")
        .selectExpr("*", "explode(sequence(one + 1, chunks - 1)) AS two")
        .selectExpr("*", f"inline(array({alignment_structs})) AS (longer_by, shift)")
        .where("shift = 0 OR two > one + 1")
        .transform(derive, signature=signature_expr)
    )
