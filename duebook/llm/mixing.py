"""Sample sources to target weights using hash thresholds, without sorting any documents.

A source with a target of 1.4 times its size contributes every document once, plus a second copy of
those whose hash is below a threshold. The threshold comes from a histogram of words per hash
bucket: only the bucket in which the budget runs out is subdivided, until it holds one document.
All budgets use the same hash, so the mixture for a smaller budget is a subset of any larger one.

Only built-in Spark functions are used, and only sums per source and bucket are shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from duebook.functions.expressions import (
    array_literal,
    derive,
    first_match,
    literal,
    aliased_columns,
    nth,
)
from duebook.llm.corpus import attach, unnest_document, nest_document
from duebook.operators.grouping import SkewAwareGrouping
from duebook.operators.ordered import OrderedGroups
from duebook.sources.scratch import WorkingTable, materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

WORD_COUNT = r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"

_HASH_BITS = 60
_BUCKET_BITS = 12


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Weight sources by name. Unlisted sources get weight 0 and are excluded from the mixture."""
    cases = [
        (
            "source IS NULL" if name is None else f"source = {literal(name)}",
            literal(float(weight)),
        )
        for name, weight in weights.items()
    ]
    return lambda sources: derive(sources, weight=first_match(cases, otherwise="0D"))


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights to sources round-robin, in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = OrderedGroups.of(
            sources, SkewAwareGrouping.measure(sources), "source"
        )
        index_expr = f"int((place - 1) % {len(weights)}) + 1"
        return (
            ordered.with_running_sums(place="1")
            .derive(weight=nth(index_expr, weights))
            .rows
        )

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """A sampling plan giving the number of copies of each document for each budget.

    A null source is treated like any other source, and a null text has size 0. Duplicate rows all
    count and are sampled together. A source deviates from its target by at most half the size of
    its boundary document, including that row's duplicates. On a tie the document is included.
    Results depend on the seed but not on partitioning or other columns. Ids may be null, and an
    empty corpus yields an empty mixture.

    Attributes:
        sizes: The ``doc_id``, ``source_key``, ``size`` and ``hash`` of each row.
        quotas: Per source and ``budget``, the ``source_size``, ``target``, number of full
            ``passes``, and hash ``threshold`` below which a document gets one extra copy.
    """

    sizes: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weighting: Weighting,
        budgets: Sequence[float] = (1.0,),
        max_repeats: int = 2,
        size: str = WORD_COUNT,
        seed: int = 0,
    ) -> Self:
        """Allocate each budget, a multiple of the corpus size, across the sources by weight.

        Targets are capped at ``max_repeats`` times the source size. Any excess is redistributed to
        the other sources by weight, up to their caps. ``size`` is any SQL expression for a
        document's token count.
        """
        budgets = tuple(sorted({float(budget) for budget in budgets}))
        if not budgets or budgets[0] < 0 or max_repeats < 1:
            raise ValueError(
                "A mixture needs budgets of 0 or more, and max_repeats of 1 or more."
            )
        sizes = materialize(
            docs.select(
                "doc_id",
                *aliased_columns(
                    size=f"bigint(coalesce({size}, 0))", **_sampling_keys(seed)
                ),
            )
        )
        sources = materialize(
            sizes.groupBy("source_key")
            .agg(*aliased_columns(source_size="sum(size)"))
            .transform(derive, source="source_key.source")
        )
        targets = _allocate_targets(weighting(sources), budgets, max_repeats)
        return cls(sizes, _compute_thresholds(sizes, targets), budgets, seed)

    def allocation(self, budget: float) -> DataFrame:
        """Return the per-row allocation for ``budget``.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``source``.
        """
        return self._with_copies(self.sizes, budget).select(
            "doc_id", "size", "source_size", "target", "copies", "source_key.source"
        )

    def draw(self, docs: DataFrame, budget: float) -> DataFrame:
        """Sample the planned corpus, returning each row unchanged, once per allocated copy."""
        allocated = self._with_copies(
            nest_document(docs, **_sampling_keys(self.seed)), budget
        )
        return unnest_document(
            allocated.select("document", expr("explode(array_repeat(0, copies))"))
        )

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mixture was planned for the budgets {self.budgets} only."
            )
        quotas = self.quotas.where(col("budget") == budget)
        joined = attach(df, quotas, ["source_key"], "inner")
        return derive(joined, copies="passes + int(hash < threshold)")


def _sampling_keys(seed: int) -> dict[str, str]:
    """Return expressions for the source join key (a struct, so nulls match) and the row hash."""
    hash_expr = f"shiftrightunsigned(xxhash64({seed}, doc_id, text), {64 - _HASH_BITS})"
    return {"source_key": "struct(source)", "hash": hash_expr}


def _allocate_targets(
    sources: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute each source's ``target`` per ``budget`` by water-filling.

    A target is the source's weight times a common level, up to its cap. Sources reach their caps
    in order of cap / weight. Assuming that exactly the preceding sources are capped gives each
    source a candidate level, which is an underestimate unless the assumption holds. The common
    level is therefore the maximum candidate, and no iteration is needed.
    """
    source_budgets = derive(
        sources,
        weight="greatest(double(weight), 0)",
        cap=f"source_size * {max_repeats}",
        budget=f"explode({array_literal(budgets)})",
    )
    by_budget = SkewAwareGrouping.measure(source_budgets, "budget")
    remaining = "budget * corpus_size - (caps_through - cap)"
    levels = (
        OrderedGroups.of(source_budgets, by_budget, "try_divide(cap, weight)", "source")
        .with_running_sums(caps_through="cap", weights_through="weight")
        .with_group_sums(corpus_size="source_size", weights="weight")
        .derive(
            level=f"IF(weight > 0, ({remaining}) / (weights - weights_through + weight), 0)"
        )
        .rows
    )
    return by_budget.with_aggregates(levels, common_level="max(level)").select(
        "source_key",
        "budget",
        "source_size",
        *aliased_columns(target="least(cap, common_level * weight)"),
    )


def _compute_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the ``passes`` and ``threshold`` columns to ``targets``.

    While a quota's ``missing`` word count is positive, its threshold is its boundary bucket's start.
    """
    state = WorkingTable()
    quotas = derive(targets, passes="int(coalesce(try_divide(target, source_size), 0))")
    quotas = state.replace(
        derive(quotas, missing="target - passes * source_size", threshold="0L")
    )
    for free_bits in range(_HASH_BITS, 0, -_BUCKET_BITS):
        resolved = quotas.where("missing <= 0")
        pending = quotas.where("missing > 0")
        if pending.isEmpty():
            break
        quotas = state.replace(
            resolved.unionByName(_refine_thresholds(sizes, pending, free_bits))
        )
    return quotas.drop("missing")


def _refine_thresholds(
    sizes: DataFrame, quotas: DataFrame, free_bits: int
) -> DataFrame:
    """Subdivide each boundary bucket, whose hashes differ only in their lowest ``free_bits`` bits.

    If the new boundary bucket holds a single hash, it is included when that is closer to the target.
    """

    def bucket_start_expr(bits: int) -> str:
        return f"shiftleft(shiftright(hash, {bits}), {bits})"

    join_keys = ["source_key", "threshold"]
    bucketed = derive(sizes.where("size > 0"), threshold=bucket_start_expr(free_bits))
    histograms = (
        attach(bucketed, quotas.select(*join_keys), join_keys, "left_semi")
        .groupBy(
            *join_keys,
            *aliased_columns(start=bucket_start_expr(free_bits - _BUCKET_BITS)),
        )
        .agg(
            *aliased_columns(words="sum(size)", lowest="min(hash)", highest="max(hash)")
        )
        .groupBy(*join_keys)
        .agg(
            *aliased_columns(
                buckets="sort_array(collect_list(struct(start, words, lowest, highest)))"
            )
        )
    )
    next_state = (
        "struct(walk.missing - walk.bucket.words AS missing, following AS bucket)"
    )
    scan_expr = (
        "aggregate(slice(buckets, 2, size(buckets)), struct(missing, buckets[0] AS bucket),"
        f" (walk, following) -> IF(walk.missing > walk.bucket.words, {next_state}, walk))"
    )
    has_single_hash = "walk.bucket.lowest = walk.bucket.highest"
    final_threshold = "walk.bucket.lowest + int(2 * walk.missing >= walk.bucket.words)"
    return derive(
        derive(attach(histograms, quotas, join_keys, "inner"), walk=scan_expr),
        threshold=f"IF({has_single_hash}, {final_threshold}, walk.bucket.start)",
        missing=f"IF({has_single_hash}, 0, walk.missing)",
    ).select(*quotas.columns)
