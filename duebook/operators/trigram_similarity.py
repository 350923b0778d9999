"""Exact similarity self-join on names, using Jaccard similarity of character trigrams."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from duebook.functions.expressions import derive, aliased_columns
from duebook.sizing import repartition_if_small
from duebook.sources.scratch import materialize

# Names with more trigrams than this would generate too many triples, so they use single trigrams.
_MAX_SIZE_FOR_TRIPLES = 40


def find_similar_pairs(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of distinct ``name`` values whose trigram Jaccard similarity meets the threshold.

    Names must have three or more characters, all upper-case ASCII letters or digits. Returns one
    row per pair, with ``name_a``, ``name_b`` and ``similarity``.

    With trigrams sorted by ascending frequency, similar names must share several in their prefixes
    (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). Candidates are therefore found
    by joining on triples of each name's rarest trigrams: a common suffix such as "LIMITED"
    generates no candidates, and there are no false negatives.
    """
    # A pair meets the threshold when its overlap is at least this fraction of the summed set sizes.
    min_overlap_ratio = threshold / (1 + threshold)
    triple_size_range = range(1 // min_overlap_ratio + 1, _MAX_SIZE_FOR_TRIPLES + 1)

    token_sets_df = repartition_if_small(materialize(_tokenize_by_frequency(names)))
    smaller_sets_df = derive(
        token_sets_df,
        overlap=_ceil_fraction("size", 2 * min_overlap_ratio),
        least_size="size",
    )
    min_match_size = _ceil_fraction("size", threshold)
    larger_sets_df = derive(
        token_sets_df, overlap=min_match_size, least_size=min_match_size
    )
    smaller_signatures_df = _explode_signatures(
        smaller_sets_df, triple_size_range
    ).toDF("name_a", "size_a", "signature")
    larger_signatures_df = _explode_signatures(larger_sets_df, triple_size_range).toDF(
        "name_b", "size_b", "signature"
    )

    intersection_size = (
        f"size(array_intersect({_trigrams('name_a')}, {_trigrams('name_b')}))"
    )
    # Spark's size estimates ignore explode, so without the hint it might broadcast the signatures.
    return (
        smaller_signatures_df.join(larger_signatures_df.hint("merge"), "signature")
        .where("size_a < size_b OR size_a = size_b AND name_a < name_b")
        .where(f"size_a >= {_ceil_fraction('size_b', threshold)}")
        .groupBy("name_a", "name_b")
        .agg(*aliased_columns(sizes="max(size_a + size_b)"))
        .transform(derive, shared=intersection_size)
        .where(f"shared >= {_ceil_fraction('sizes', min_overlap_ratio)}")
        .selectExpr("name_a", "name_b", "shared / (sizes - shared) AS similarity")
    )


def _trigrams(name: str) -> str:
    return f"array_distinct(transform(sequence(1, length({name}) - 2), i -> substr({name}, i, 3)))"


def _ceil_fraction(count: str, ratio: Fraction) -> str:
    return f"int(({count} * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator})"


def _tokenize_by_frequency(names: DataFrame) -> DataFrame:
    """Return each name with its trigram ``tokens``, rarest first, and their count as ``size``."""
    trigrams_df = names.selectExpr("name", f"explode({_trigrams('name')}) AS trigram")
    # There are only 36^3 possible trigrams, which bounds the broadcast size.
    vocabulary_df = trigrams_df.groupBy("trigram").agg(
        *aliased_columns(token=f"count(*) * {36**3} + bigint(conv(trigram, 36, 10))")
    )
    return (
        trigrams_df.join(broadcast(vocabulary_df), "trigram")
        .groupBy("name")
        .agg(
            *aliased_columns(
                tokens="sort_array(collect_list(token))", size="int(count(*))"
            )
        )
    )


def _explode_signatures(
    token_sets_df: DataFrame, triple_size_range: range
) -> DataFrame:
    """Generate each name's prefix signatures for pairs that share at least ``overlap`` trigrams.

    The smaller set in a pair has between ``least_size`` and ``size`` trigrams, and determines
    whether the pair is joined on triples or on single trigrams. Names near the size cutoff need
    both kinds of signature.
    """
    triples_df = (
        token_sets_df.where(
            f"size >= {triple_size_range.start} AND least_size < {triple_size_range.stop}"
        )
        .transform(derive, spare="size - greatest(overlap, 3)")
        .transform(derive, i="explode(sequence(0, spare))")
        .transform(derive, j="explode(sequence(i + 1, spare + 1))")
        .transform(derive, k="explode(sequence(j + 1, spare + 2))")
        .selectExpr("name", "size", "xxhash64(tokens[i], tokens[j], tokens[k])")
    )
    out_of_range_df = token_sets_df.where(
        f"least_size < {triple_size_range.start} OR size >= {triple_size_range.stop}"
    )
    singles_df = out_of_range_df.selectExpr(
        "name", "size", "explode(slice(tokens, 1, size - overlap + 1))"
    )
    return triples_df.union(singles_df)
