"""Test the suffix automaton and leak detection against a brute-force sliding window search."""

import re

import pytest

from duebook.llm.decontamination import LeakLimits, find_leaks, remove_leaks
from duebook.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents, random_prose, table, with_clashing_columns


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, limits):
    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        window_size = limits.window(len(item))
        windows = [
            item[start : start + window_size]
            for start in range(len(item) - window_size + 1)
        ]
        for start in range(len(words) - window_size + 1):
            if words[start : start + window_size] in windows:
                matched_positions.update(range(start, start + window_size))
                item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        ",".join(sorted(map(str, item_ids - {None}))),
    )


def test_automaton_tracks_longest_match(rng):
    for _ in range(100):
        items = ["".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(4)]
        text = "".join(rng.choices("abcd", [5, 5, 5, 1], k=40))
        expected = [
            max(
                size
                for size in range(end + 1)
                if any(text[end - size : end] in item for item in items)
            )
            for end in range(1, 41)
        ]
        automaton = SuffixAutomaton(items)
        assert [length for _, length in automaton.stream(text)] == expected
        assert len(automaton.lengths) <= 2 * sum(map(len, items)) + 1


@pytest.mark.parametrize(
    "limits", [LeakLimits(), LeakLimits(7, coverage=0.6, shard_bytes=300)]
)
def test_find_leaks_matches_brute_force(spark, rng, limits):
    def random_text(num_tokens):
        tokens = rng.choices(["ka", "KA", "dé", "7"], k=num_tokens)
        return "".join(token + rng.choice([" ", ", ", "_", "\n"]) for token in tokens)

    items = [(n, random_text(rng.randrange(5, 25))) for n in range(12)]
    items += [
        (12, "Solo!"),
        (13, items[0][1]),
        items[1],
        (14, None),
        (15, "?"),
        (None, "no id"),
    ]
    texts = [
        f"{random_text(20)}{rng.choice(items[:12])[1][:50]} {random_text(20)}"
        for _ in range(60)
    ]
    texts += [None, "", "solo", "a SOLO part", "solos", "No-ID", "DÉ " * 30]
    rows = [*enumerate(texts), (None, texts[0]), (1, texts[1])]
    result = find_leaks(
        make_documents(spark, rows), table(spark, "item_id text", items), limits
    )
    assert_same_rows(
        result.selectExpr(
            "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')"
        ).collect(),
        [
            (doc_id, *brute_force_contamination(text, items, limits))
            for doc_id, text in rows
        ],
    )


def test_removes_leaked_spans_and_drops_heavily_contaminated_documents(spark, rng):
    item = "What is two plus two, and why would anyone ask that?"
    long_text = random_prose(rng, 300_000)
    rows = [(1, f"{long_text} ({item.upper()}) é"), (2, f"Quiz: {item}")]
    rows += [(3, "Two  plus two."), (4, None)]
    docs = with_clashing_columns(
        make_documents(spark, rows).selectExpr("*", "-1 AS n_chars")
    )
    result = remove_leaks(docs, table(spark, "item_id text", [(1, item)]))
    assert result.dtypes == docs.dtypes
    cleaned_text = f"{long_text} (\n?) é"
    assert_same_rows(
        result.select("doc_id", "text", "n_chars").collect(),
        [
            (1, cleaned_text, len(cleaned_text)),
            (3, "Two  plus two.", -1),
            (4, None, -1),
        ],
    )


def test_empty_inputs_have_no_leaks(spark):
    no_items, one_item = (
        table(spark, "item_id text", rows) for rows in ([], [(1, "ka")])
    )
    assert find_leaks(make_documents(spark, [(1, "ka lo")]), no_items).collect() == [
        (1, 2, 0, [], [])
    ]
    assert remove_leaks(make_documents(spark, []), one_item).isEmpty()
