"""Tests for the vectorised tokeniser against Python's built-in split."""

import pyarrow as pa

from duebook.llm.words import (
    LOWER_CASE_TABLE,
    TokenBatch,
    merge_spans,
    iter_text_chunks,
)


def test_token_hashes_match_iff_tokens_are_equal(rng):
    fragments = ["a", "A", "é", "\0", "b" * 7, "b" * 31, " ", "\t\n", "\u00a0"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))).encode()
        for _ in range(2000)
    ]
    batch = TokenBatch(texts, LOWER_CASE_TABLE)
    expected = [text.lower().split() for text in texts]
    assert batch.counts.tolist() == [len(tokens) for tokens in expected]
    all_tokens = [token for tokens in expected for token in tokens]
    pairs = set(zip(all_tokens, batch.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(all_tokens)) == len(set(batch.hashes.tolist()))


def test_chunks_keep_texts_intact_and_treat_null_as_empty():
    chunks = list(iter_text_chunks(pa.array(["abc", None, "x" * 20, "é"]), size=4))
    assert [texts for _, texts in chunks] == [[b"abc", b"", b"x" * 20], ["é".encode()]]
    assert list(iter_text_chunks(pa.array([], pa.string()))) == []


def test_merges_adjacent_and_overlapping_spans():
    assert merge_spans([(5, 6), (0, 3), (1, 2), (3, 4)]) == [(0, 4), (5, 6)]
