"""Decontaminate a training corpus by removing text that matches benchmark items.

The normalised items are indexed in a generalised suffix automaton. Streaming a document through it
gives the longest match against any item ending at each word. A match counts as a leak if it is long
enough or covers a large enough fraction of its item.

The automaton is broadcast, so a scan needs no shuffle. To bound its size, a large benchmark is
split into shards and the corpus is scanned once per shard.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from duebook.functions.expressions import derive, aliased_columns
from duebook.llm.corpus import ROW_KEY_EXPR, attach, unnest_document, nest_document
from duebook.llm.suffix_automaton import SuffixAutomaton
from duebook.llm.words import (
    TokenBatch,
    build_translation_table,
    merge_spans,
    ngram_hashes,
    iter_text_chunks,
)
from duebook.sources.scratch import materialize

# Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
_SEPARATORS = bytes(
    set(range(0x80)) - set((string.ascii_letters + string.digits).encode())
)
_NORMALISATION_TABLE = build_translation_table(_SEPARATORS, lower_case=True)

_PREFILTER_BITS = 22

# ``cleaned`` is the text with its leaks removed, or null if it has none.
_LEAKS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
        "cleaned": pa.string(),
    }
)
_MATCH_FIELDS = "spans: array<struct<start: long, end: long>>, item_ids: array<string>"
_MATCHED_WORD_COUNT = (
    "aggregate(leaks.spans, 0L, (sum, span) -> sum + span.end - span.start)"
)


@dataclass(frozen=True)
class LeakLimits:
    """Thresholds for treating a benchmark match as a leak.

    Attributes:
        words: A match of at least this many words is a leak.
        coverage: A shorter match is also a leak if it covers at least this fraction of its item.
        shard_bytes: Approximate bytes of benchmark text per automaton. The automaton needs on the
            order of 100 times that much memory in each Python worker. Does not affect results.
    """

    words: int = 10
    coverage: float = 1.0
    shard_bytes: int = 2 << 20

    def __post_init__(self):
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "A leak needs at least one word, and a coverage above 0 and up to 1."
            )

    def window(self, item_word_count: int) -> int:
        """Return the minimum match length, in words, that counts as a leak of an item."""
        return min(self.words, math.ceil(self.coverage * item_word_count))


DEFAULT_LIMITS = LeakLimits()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, limits: LeakLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find leaks of the benchmark items (``item_id``, ``text``) in each document.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of leaked words), the leak ``spans`` as
    word offsets (``start``, exclusive ``end``), and the distinct ``item_ids`` as sorted strings.
    Matching ignores ASCII case, punctuation and whitespace.

    A null text has no words, and an item with no words never matches. An item with a null id is
    matched but omitted from ``item_ids``. Each row is scanned independently, regardless of length,
    so duplicates get the same result. If either table is empty there are no leaks. Other columns
    are ignored.
    """
    scanned_df = _with_leaks(docs.select("doc_id", "text"), benchmark, limits)
    return derive(scanned_df, n_hit=_MATCHED_WORD_COUNT).select(
        "document.doc_id", "leaks.n_words", "n_hit", "leaks.spans", "leaks.item_ids"
    )


def remove_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: LeakLimits = DEFAULT_LIMITS,
    max_leak_fraction: float = 0.5,
) -> DataFrame:
    """Replace each span reported by ``find_leaks`` with a newline.

    A document is dropped if more than ``max_leak_fraction`` of its words are leaked. Documents
    without leaks, including null and empty texts, are unchanged. All other columns pass through.
    """
    scanned_df = _with_leaks(docs, benchmark, limits)
    filtered_df = scanned_df.where(
        f"{_MATCHED_WORD_COUNT} <= {max_leak_fraction} * leaks.n_words"
    )
    return unnest_document(filtered_df, coalesce("leaks.cleaned", "document.text"))


def _with_leaks(docs: DataFrame, benchmark: DataFrame, limits: LeakLimits) -> DataFrame:
    """Nest each row in a ``document`` struct and add its ``leaks`` column.

    The matches of every shard but the last are materialized, so no task needs two automata at once.
    """
    nested_df = nest_document(docs, row_key=ROW_KEY_EXPR)
    *prior_shards, last_shard = _shard_benchmark(benchmark, limits)
    input_df = derive(nested_df, known=f"CAST(NULL AS struct<{_MATCH_FIELDS}>)")
    if prior_shards:
        scan_dfs = (
            input_df.select("row_key", _scan(shard, limits)) for shard in prior_shards
        )
        match_dfs = (
            df.select("row_key", "leaks.spans", "leaks.item_ids") for df in scan_dfs
        )
        materialized_dfs = (
            materialize(df.where("size(spans) > 0").distinct()) for df in match_dfs
        )
        merge_expr = (
            "struct(flatten(collect_list(spans)) AS spans,"
            " flatten(collect_list(item_ids)) AS item_ids)"
        )
        known_df = (
            reduce(DataFrame.union, materialized_dfs)
            .groupBy("row_key")
            .agg(*aliased_columns(known=merge_expr))
        )
        size_expr = "sum(size(known.spans) + size(known.item_ids))"
        input_df = attach(
            nested_df, materialize(known_df), ["row_key"], "left", size_expr
        )
    return input_df.select("document", _scan(last_shard, limits))


def _shard_benchmark(benchmark: DataFrame, limits: LeakLimits) -> list[DataFrame]:
    items = (
        benchmark.where("text != ''")
        .selectExpr("string(item_id) item_id", "text")
        .distinct()
    )
    total_bytes = (
        items.selectExpr("sum(octet_length(concat_ws('', item_id, text)))").first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / limits.shard_bytes)
    return [
        items.where(f"pmod(xxhash64(item_id, text), {num_shards}) = {i}")
        for i in range(num_shards)
    ]


def _scan(items: DataFrame, limits: LeakLimits) -> Column:
    """Build the ``leaks`` column by merging matches of these items with the ``known`` column."""
    broadcast_finder = items.sparkSession.sparkContext.broadcast(
        _LeakFinder(items.collect(), limits)
    )

    @arrow_udf(f"struct<n_words: long, {_MATCH_FIELDS}, cleaned: string>")
    def detect_leaks(texts: pa.Array, known: pa.Array) -> pa.Array:
        leaks = []
        for row_slice, chunk in iter_text_chunks(texts):
            leaks += map(
                _merge_matches,
                chunk,
                broadcast_finder.value.scan(chunk),
                known[row_slice].to_pylist(),
            )
        return pa.array(leaks, _LEAKS_TYPE)

    # Mark the UDF nondeterministic so the optimiser does not duplicate it in a downstream filter.
    return detect_leaks.asNondeterministic()("document.text", "known").alias("leaks")


def _merge_matches(
    text: bytes, found: tuple[int, list, set], known: dict | None
) -> tuple:
    n_words, spans, item_ids = found
    if known:
        spans = spans + [(span["start"], span["end"]) for span in known["spans"]]
        item_ids = item_ids.union(known["item_ids"])
    spans = merge_spans(spans)
    return (
        n_words,
        spans,
        sorted(item_ids - {None}),
        _remove_spans(text, spans) if spans else None,
    )


class _LeakFinder:
    """A suffix automaton over benchmark items, with the states that match a window marked.

    A window is a run of words from an item that is just long enough to count as a leak.
    """

    def __init__(self, items: Sequence[tuple[str | None, str]], limits: LeakLimits):
        texts = [text.encode() for _, text in items]
        sequences = [text.translate(_NORMALISATION_TABLE).split() for text in texts]
        window_sizes = [limits.window(len(sequence)) for sequence in sequences]
        self._automaton = automaton = SuffixAutomaton(sequences)

        self._marks = defaultdict(dict)
        for (item_id, _), sequence, window_size in zip(
            items, sequences, window_sizes, strict=True
        ):
            for state in automaton.windows(sequence, window_size):
                self._marks[state].setdefault(window_size, set()).add(item_id)
        self._nearest_mark = [0] * len(automaton.links)
        for state in sorted(
            range(1, len(automaton.links)), key=automaton.lengths.__getitem__
        ):
            marked_ancestor = self._nearest_mark[automaton.links[state]]
            self._nearest_mark[state] = (
                state if state in self._marks else marked_ancestor
            )

        words = TokenBatch(texts, _NORMALISATION_TABLE)
        self._known_pairs = np.zeros(1 << _PREFILTER_BITS, bool)
        self._known_pairs[_prefilter_indices(ngram_hashes(words.hashes, 2))] = True
        self._shortest_window = np.full(1 << _PREFILTER_BITS, 255, np.uint8)
        min_lengths = np.repeat(
            np.minimum(window_sizes, 255).astype(np.uint8), words.counts
        )
        np.minimum.at(
            self._shortest_window, _prefilter_indices(words.hashes), min_lengths
        )

    def scan(self, texts: Sequence[bytes]) -> Iterator[tuple[int, list, set]]:
        """Yield the word count, leak spans and matched item ids for each text."""
        words = TokenBatch(texts, _NORMALISATION_TABLE)
        spans = defaultdict(list)
        matches = defaultdict(set)
        for start, tokens in self._stretches(words):
            doc_index = int(words.owners[start])
            offset = start - int(words.bounds[doc_index])
            for end, state, window_size in self._windows_in(tokens):
                spans[doc_index].append((offset + end - window_size, offset + end))
                matches[doc_index].add((state, window_size))
        for doc_index, n_words in enumerate(words.counts.tolist()):
            item_ids = (
                self._marks[state][window_size]
                for state, window_size in matches.get(doc_index, ())
            )
            yield n_words, spans.get(doc_index, []), set().union(*item_ids)

    def _windows_in(self, tokens: Iterable[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield the end offset, automaton state and size of every matching window."""
        for end, (state, match_length) in enumerate(
            self._automaton.stream(tokens), start=1
        ):
            while state := self._nearest_mark[state]:
                yield from (
                    (end, state, size)
                    for size in self._marks[state]
                    if size <= match_length
                )
                state = self._automaton.links[state]

    def _stretches(self, words: TokenBatch) -> Iterator[tuple[int, list[bytes]]]:
        """Yield the start offset and tokens of each segment that could contain a matching window.

        A match cannot span a bigram that occurs in no item, so the text is split there and segments
        that are too short are skipped. Hash collisions only produce extra candidates.
        """
        if not len(words.starts):
            return
        same_segment = self._known_pairs[
            _prefilter_indices(ngram_hashes(words.hashes, 2))
        ]
        same_segment &= words.owners[1:] == words.owners[:-1]
        starts = np.flatnonzero(np.concatenate([[True], ~same_segment]))
        lengths = np.diff(starts, append=len(words.starts))
        is_long_enough = (
            np.repeat(lengths, lengths)
            >= self._shortest_window[_prefilter_indices(words.hashes)]
        )
        candidates = np.unique(
            np.searchsorted(starts, np.flatnonzero(is_long_enough), side="right") - 1
        )
        segment_texts = words.spelled(starts[candidates], lengths[candidates])
        yield from zip(
            starts[candidates].tolist(), map(bytes.split, segment_texts), strict=True
        )


def _prefilter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _PREFILTER_BITS)).view(np.int64)


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    words = TokenBatch([text], _NORMALISATION_TABLE)
    starts = words.starts - words.offsets[0]
    ends = words.ends - words.offsets[0]
    byte_spans = [(starts[start], ends[end - 1]) for start, end in spans]
    gaps = pairwise([(0, 0), *byte_spans, (len(text), len(text))])
    return b"\n".join(text[start:end] for (_, start), (end, _) in gaps).decode(
        errors="replace"
    )
