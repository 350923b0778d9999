"""Bloom-style prefiltering to avoid shuffling unmatched rows in highly selective joins.

Even if the lookup is too large to broadcast, a bitmap of its key hashes is small enough. Rows whose
bit is unset cannot match. The rest go through an exact join, so a saturated bitmap reduces the
benefit but does not affect correctness.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from duebook.functions.expressions import derive, null_safe_flag, aliased_columns
from duebook.operators.grouping import SkewAwareGrouping
from duebook.sizing import fits_broadcast, is_small

# Maximum number of 64-bit words in the bitmap table, regardless of the number of keys.
_WORDS = 2**20


def prefilter_by_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into possible matches and definite non-matches without shuffling them.

    Rows with equal keys, including nulls, end up in the same output. The keys must have the same
    types on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap_df = lookup_df.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({bit_mask})")
    )
    probed_df = derive(rows, _word=word_index).join(
        broadcast(bitmap_df), "_word", "left"
    )
    is_bit_set = null_safe_flag(f"(_bits & {bit_mask}) != 0")
    candidates_df = probed_df.where(is_bit_set)
    unmatched_df = probed_df.where(f"NOT {is_bit_set}")
    return candidates_df.drop("_word", "_bits"), unmatched_df.drop("_word", "_bits")


def join_sparse(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``join_lookup``, but shuffle only the rows that pass the bitmap prefilter.

    Both sides are read more than once, so they should be cheap to scan.
    """
    if is_small(rows) or fits_broadcast(lookup_df):
        return rows.join(lookup_df, list(keys), how)
    candidates_df, unmatched_df = prefilter_by_keys(rows, lookup_df, keys)
    joined_df = SkewAwareGrouping.measure(rows, *keys).join(
        candidates_df, lookup_df, how
    )
    if how in ("left", "left_anti"):
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df
