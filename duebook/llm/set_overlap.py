"""Exact Jaccard similarity joins on sets of hashes, given as ``node`` and ``shingles`` columns.

Two similar sets must share one of their rarest few shingles (the prefix and positional filters of
Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). A widely quoted
passage therefore does not generate candidate pairs by itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, posexplode

from duebook.functions.expressions import derive, aliased_columns
from duebook.operators.grouping import SkewAwareGrouping, join_lookup
from duebook.sources.scratch import materialize


def verified(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the node pairs (``a``, ``b``) with Jaccard similarity of at least ``min_percent``."""
    joined = pairs
    for side in ("a", "b"):
        lookup = sets.select(
            *aliased_columns(**{side: "node", f"set_{side}": "shingles"})
        )
        joined = SkewAwareGrouping.measure(pairs, side).join(joined, lookup)
    return filter_similar_pairs(joined, min_percent)


def filter_similar_pairs(pairs: DataFrame, min_percent: int) -> DataFrame:
    """Like ``verified``, for pairs that already have ``set_a`` and ``set_b`` columns."""
    overlap = "size(array_intersect(set_a, set_b))"
    is_similar = _meets_jaccard_threshold(
        overlap, "size(set_a)", "size(set_b)", min_percent
    )
    return pairs.where(is_similar).select("a", "b")


def build_prefix_index(sets: DataFrame, min_percent: int) -> DataFrame:
    """Index shingles that could be a set's first match with a similar set in another ``component``.

    Each entry has the set's ``size`` and the number of shingles ``remaining`` from that position.
    Shingles unique to one component rank as the rarest, so a set with too many of them has no
    entries. The index stays valid when components merge.
    """
    entries = derive(sets, size="size(shingles)").select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    aggregations = aliased_columns(
        holders="count(*)",
        smallest="min(size)",
        crosses="min(component) != max(component)",
    )
    shared_shingles = (
        entries.groupBy("shingle").agg(*aggregations).where("crosses").drop("crosses")
    )
    by_rarity = "sort_array(collect_list(struct(holders, shingle, smallest)))"
    # The smallest set with this shingle and the threshold both give lower bounds on a match's size.
    min_candidate_size = (
        f"greatest(entry.smallest, bigint(size) * {min_percent} div 100)"
    )
    return (
        join_lookup(entries, materialize(shared_shingles), ["shingle"])
        .groupBy("node", "component", "size")
        .agg(*aliased_columns(by_rarity=by_rarity, shared="int(count(*))"))
        .select("*", posexplode("by_rarity").alias("position", "entry"))
        .transform(derive, remaining="shared - position")
        .where(
            _meets_jaccard_threshold(
                "remaining", "size", min_candidate_size, min_percent
            )
        )
        .select("entry.shingle", "node", "component", "size", "remaining")
    )


def exclude_largest_component(entries: DataFrame) -> DataFrame:
    """Drop each shingle's largest component and add the shingle's total entry count as ``holders``.

    Every cross-component pair includes a remaining entry, so this avoids a self-join of the largest
    component, whose nodes are already connected.
    """
    largest_components = (
        entries.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            *aliased_columns(
                largest="max(struct(count, component))", holders="sum(count)"
            )
        )
        .where("largest.count < holders")
    )
    joined = join_lookup(entries, materialize(largest_components), ["shingle"])
    return joined.where("component != largest.component").drop("largest")


def find_cross_component_pairs(
    entries: DataFrame, probe_entries: DataFrame, min_percent: int, num_buckets: int = 1
) -> DataFrame:
    """Return candidate pairs (``a``, ``b``) covering all similar pairs whose ``component`` differs.

    If ``num_buckets`` exceeds 1, nodes are hashed into buckets and paired only within their bucket.
    """
    bucket_expr = f"pmod(xxhash64({num_buckets}, node), {num_buckets})"
    probes = probe_entries.select(
        "shingle",
        *aliased_columns(
            part=bucket_expr, other="struct(node, component, size, remaining)"
        ),
    )
    max_overlap = "least(remaining, other.remaining)"
    return (
        join_lookup(derive(entries, part=bucket_expr), probes, ["shingle", "part"])
        .where("component != other.component")
        .where(_meets_jaccard_threshold(max_overlap, "size", "other.size", min_percent))
        .select(
            *aliased_columns(
                a="least(node, other.node)", b="greatest(node, other.node)"
            )
        )
        .distinct()
    )


def _meets_jaccard_threshold(
    overlap: str, size: str, other_size: str, min_percent: int
) -> str:
    """Build an integer-only Jaccard predicate, using union = size + other_size - overlap."""
    return f"{100 + min_percent}L * {overlap} >= {min_percent} * (bigint({size}) + {other_size})"
