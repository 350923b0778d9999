"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from duebook.llm import near_duplicates
from duebook.llm.near_duplicates import (
    LshConfig,
    drop_near_duplicates,
    half_keys,
    near_duplicate_components,
)
from duebook.llm.set_overlap import (
    exclude_largest_component,
    find_cross_component_pairs,
    build_prefix_index,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    random_prose,
    with_clashing_columns,
)


def make_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_near_duplicates(rows, shingle_size):
    shingles = [make_shingles(text, shingle_size) for _, text in rows]
    eligible = [
        n for n, (doc_id, _) in enumerate(rows) if doc_id is not None and shingles[n]
    ]
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(eligible, 2):
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b]):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    for (doc_id, _), doc_shingles, component in zip(
        rows, shingles, components, strict=True
    ):
        min_doc_id = min(rows[member][0] for member in component)
        yield doc_id, len(doc_shingles), min_doc_id, doc_id == min_doc_id


def make_edge_case_rows(rng):
    """Build clusters above and below the threshold, a chain, a shared passage and edge cases."""
    texts = [None, "", " \t", "ka", "KA\n", "ka lo", "dé", "DÉ"]
    for original in (random_prose(rng, 80) for _ in range(3)):
        texts += [
            replace_random_words(rng, original, rng.randrange(4)) for _ in range(10)
        ]
    texts.append(random_prose(rng, 60))
    for _ in range(8):
        texts.append(replace_random_words(rng, texts[-1], 1))
    passage = random_prose(rng, 60)
    ten_shingle_words = random_prose(rng, 13).split()
    texts += [f"{passage} {random_prose(rng, rng.randrange(25))}" for _ in range(15)]
    texts += [" ".join(ten_shingle_words[:count]) for count in (13, 11, 9)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    return [*rows, *rows[:3], (None, passage), (None, None), (7, random_prose(rng, 30))]


def test_components_match_brute_force(spark, rng, at_either_size):
    rows = make_edge_case_rows(rng)
    result = near_duplicate_components(
        make_documents(spark, rows), LshConfig(shingle_words=4)
    )
    assert_same_rows(result.collect(), brute_force_near_duplicates(rows, 4))


def test_connects_sparse_cluster_without_verifying_most_pairs(spark, rng, monkeypatch):
    pair_counts = []
    original_verified = near_duplicates.verified

    def verified_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(near_duplicates, "verified", verified_spy)
    monkeypatch.setattr(near_duplicates, "_FEW_COMPARISONS", 1)
    original = random_prose(rng, 45)
    rows = [(n, replace_random_words(rng, original, 2)) for n in range(600)]
    result = near_duplicate_components(
        make_documents(spark, rows), LshConfig(shingle_words=3)
    )
    assert_same_rows(result.collect(), brute_force_near_duplicates(rows, 3))
    assert len(pair_counts) > 2 and sum(pair_counts) < 0.1 * 600 * 599 / 2


def test_distributes_large_cluster_across_hub_replicas(spark):
    edges = spark.range(1000).selectExpr(
        "id AS node", "struct(1 AS typicality, 0L AS node) hub"
    )
    assignments = near_duplicates._select_best_hubs(edges).toPandas()
    (num_replicas,) = assignments.replicas.dropna()
    assert set(assignments.replica) == set(range(int(num_replicas)))
    assert assignments.replica.value_counts().max() < 64


def test_keeps_one_row_per_component_and_preserves_columns(spark, rng):
    long_text = random_prose(rng, 200_000)
    same_prefix = long_text[: len(long_text) // 2] + random_prose(rng, 100_000)
    rows = [
        (1, long_text),
        (2, replace_random_words(rng, long_text, 500)),
        (3, same_prefix),
    ]
    rows += [(4, "ka"), (4, "ka"), (5, "Ka"), (6, None), (7, None), (None, "ka")]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id").collect(), [[n] for n in (1, 3, 4, 6, 7, None)]
    )


def test_empty_corpus_returns_empty_result(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_half_key_collision_rate_follows_jaccard_similarity():
    config = LshConfig()
    rng = np.random.default_rng(0)
    elements = rng.integers(0, 2**63, (2000, 50), dtype=np.uint64)
    matches = half_keys(list(elements[:, :45]), config) == half_keys(
        list(elements[:, 5:]), config
    )
    assert matches.mean() == pytest.approx(0.8**3, abs=0.01)
    assert matches.sum(axis=1).var() == pytest.approx(24 * 0.512 * 0.488, rel=0.15)
    assert config.miss_probability(0.8) < 1e-6


def test_candidates_exclude_shared_passage_and_same_component_pairs(spark):
    overlapping = [
        (n, n, [*range(60), *range(100 * n, 100 * n + 40)]) for n in range(1, 30)
    ]
    connected = [(n, 50, [*range(-99, 0), 100 * n]) for n in range(50, 80)]
    singleton = (99, 99, list(range(-99, 0)))
    ddl = "node long, component long, shingles array<long>"
    index = build_prefix_index(
        spark.createDataFrame([*overlapping, *connected, singleton], ddl), 80
    )
    pairs = find_cross_component_pairs(index, exclude_largest_component(index), 80)
    assert_same_rows(pairs.collect(), [(n, 99) for n in range(50, 80)])
