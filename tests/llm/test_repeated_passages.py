"""Tests for repeated passage removal against a brute-force index of all word windows."""

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import repeated_passages
from duebook.llm.repeated_passages import remove_repeated_passages, super_kmers
from duebook.llm.words import CASE_PRESERVING_TABLE, TokenBatch
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    random_prose,
    with_clashing_columns,
)

NO_HOT_HASHES = np.zeros(0, np.uint64)


def brute_force_passage_removal(rows, window):
    tokenised = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenised if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenised:
        removed = set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if min_doc_ids[tuple(words[start : start + window])] < doc_id:
                removed.update(range(start, start + window))
        cleaned = b" ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, len(words), len(removed), cleaned.decode()


def make_edge_case_rows(rng):
    passage = random_prose(rng, 60)
    original = random_prose(rng, 200)
    words = passage.split()
    texts = [
        None,
        "",
        " \n",
        passage,
        passage.upper(),
        "\t \n".join(words),
        "ka " * 50,
        "ka " * 13,
    ]
    texts += [" ".join(words[:count]) for count in (12, 13, 14)]
    texts += [
        f"{random_prose(rng, n)} {passage}  {random_prose(rng, 20 - n)}"
        for n in range(20)
    ]
    texts += [replace_random_words(rng, original, num_edits) for num_edits in range(8)]
    texts.append(f"{random_prose(rng, 30)} " * 3)
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-3))
    return [*rows, *rows[:4], (None, passage), (5, original), (2**62, passage)]


@pytest.mark.parametrize("window", [2, 13])
def test_passage_removal_matches_brute_force(spark, rng, window):
    long_text = random_prose(rng, 100_000)
    rows = [*make_edge_case_rows(rng), (100, long_text), (101, long_text[-300:])]
    result = remove_repeated_passages(
        with_clashing_columns(make_documents(spark, rows)), window
    )
    assert_same_rows(
        result.drop("removed").collect(), brute_force_passage_removal(rows, window)
    )


def test_hot_minimisers_do_not_affect_results(spark, rng, as_if_large, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_SAMPLE_RATE", 1.0)
    rows = make_edge_case_rows(rng)
    result = remove_repeated_passages(make_documents(spark, rows), bucket_bytes=4000)
    assert_same_rows(
        result.drop("removed").collect(), brute_force_passage_removal(rows, 13)
    )


def test_empty_corpus_returns_empty_result(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()


def test_super_kmers_cover_each_window_once_with_about_3x_expansion(rng):
    starts, lengths, _ = super_kmers(
        TokenBatch([random_prose(rng, 10_000).encode()], CASE_PRESERVING_TABLE),
        13,
        NO_HOT_HASHES,
    )
    assert np.array_equal(starts + lengths - 12, [*starts[1:], 10_000 - 12])
    assert lengths.sum() < 3.4 * 10_000


def test_hot_minimiser_handling_avoids_bucket_skew_from_shared_phrase(rng):
    phrase = random_prose(rng, 12)
    texts = [
        f"{random_prose(rng, 4)} {phrase} {random_prose(rng, 4)}" for _ in range(3000)
    ]
    batch = pa.record_batch(
        {"doc_id": range(3000), "variant": [0] * 3000, "text": texts}
    )
    keys = super_kmers(
        TokenBatch([text.encode() for text in texts], CASE_PRESERVING_TABLE),
        13,
        NO_HOT_HASHES,
    )[2]
    minimisers, counts = np.unique(keys, return_counts=True)

    def max_bucket_share(hot_hashes):
        (bucketed,) = repeated_passages._Partitioner(13, 50, hot_hashes).parcels(
            [batch]
        )
        sizes = [len(strings) for strings in bucketed["strings"].to_pylist()]
        return max(sizes) / sum(sizes)

    assert (
        max_bucket_share(minimisers[counts > 20])
        < 0.03
        < 0.1
        < max_bucket_share(NO_HOT_HASHES)
    )
