"""Tests for source mixing: hand-computed targets, and thresholds checked against a hash sort."""

from collections import Counter, defaultdict

import pytest

from duebook.llm.mixing import Mixture, round_robin_weights, fixed_weights
from tests.llm.corpora import table, with_clashing_columns


def corpus(spark, rows):
    return table(spark, "doc_id source text", rows)


def test_redistributes_excess_until_no_source_exceeds_cap(spark, at_either_size):
    sizes = {"B": 10, "a": 100, "é": 400, None: 490}
    rows = [(n, source, "ka " * size) for n, (source, size) in enumerate(sizes.items())]
    rows += [(None, "B", None), (9, "a", " \n")]
    mixture = Mixture.plan(corpus(spark, rows), round_robin_weights([5, 2, 1]), [1.5])
    result = mixture.allocation(1.5).collect()
    assert len(result) == len(rows)
    assert {row.source: row.source_size for row in result} == sizes
    targets = {row.source: row.target for row in result}
    assert targets == pytest.approx({"B": 20, "a": 200, "é": 300, None: 980})


def test_thresholds_match_hash_sort_and_allocations_nest_across_budgets(spark, rng):
    rows = [
        (n, "hot" if n % 9 else "cold", "ka " * rng.randrange(9)) for n in range(12_000)
    ]
    weighting = fixed_weights({"hot": 6, "cold": 1})
    mixture = Mixture.plan(corpus(spark, rows), weighting, [0.3, 1.2])
    sorted_ids_by_source = defaultdict(list)
    for row in sorted(mixture.sizes.collect(), key=lambda row: row.hash):
        sorted_ids_by_source[row.source_key.source].append(row.doc_id)

    small, large = (
        {r.doc_id: r for r in mixture.allocation(b).collect()} for b in mixture.budgets
    )
    assert all(small[doc_id].copies <= large[doc_id].copies for doc_id in small)
    for allocation in (small, large):
        for ids in sorted_ids_by_source.values():
            epochs, remaining = divmod(
                allocation[ids[0]].target, allocation[ids[0]].source_size
            )
            for row in (
                allocation[doc_id] for doc_id in ids if allocation[doc_id].size
            ):
                assert row.copies == epochs + (2 * remaining >= row.size)
                remaining -= row.size


def test_draw_upsamples_whole_rows_regardless_of_partitioning(spark):
    rows = [(n, "web", "ka lo") for n in range(50)] + [
        (50, "books", "mi " * 200_000)
    ] * 2
    docs = with_clashing_columns(
        corpus(spark, [*rows, (51, "unlisted", "ka"), (52, None, None)])
    )
    mixture = Mixture.plan(docs, fixed_weights({"web": 1, "books": 9999}))
    mixed_df = mixture.draw(docs.repartition(3), 1.0)
    assert mixed_df.columns == docs.columns
    copy_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert copy_counts.pop(50) == 2 and sum(copy_counts.values()) == 20
    planned_df = mixture.allocation(1.0).where("source = 'web' AND copies = 1")
    assert set(copy_counts) == {row.doc_id for row in planned_df.collect()}


def test_empty_corpus_returns_empty_mix_and_unplanned_budget_raises(spark):
    mixture = Mixture.plan(corpus(spark, []), round_robin_weights([1]))
    assert mixture.draw(corpus(spark, []), 1.0).isEmpty()
    with pytest.raises(ValueError, match="planned for"):
        mixture.allocation(2.0)
