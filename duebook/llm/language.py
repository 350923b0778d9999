"""Span-level language identification for mixed-language text.

A word is a run of letters in one script. Languages that do not use that script are excluded; the
rest are scored by Naive Bayes over the word and its character n-grams. Viterbi decoding then finds
the label sequence with the highest total score, with a penalty for each language switch, so that an
isolated foreign word does not start a new span but a quoted sentence does.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.functions.expressions import array_literal, aliased_columns
from duebook.llm.words import (
    concat_ranges,
    iter_row_chunks,
    run_start_mask,
    iter_text_chunks,
)

UNDETERMINED = "und"

# Inclusive Unicode code point ranges per script. All other letters share one fallback script.
_SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
_SCRIPTS = len(_SCRIPT_RANGES) + 2

# A language uses a script if more than this fraction of its words are written in it.
_MIN_SCRIPT_SHARE = 0.02
_RULED_OUT = -1e6

_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
# Interpolation weight of the mean distribution when smoothing each language's distribution.
_SMOOTHING = 0.01
# Each letter occurs in n-grams of three lengths, which Naive Bayes would treat as independent.
_OVERLAP = 3
# Texts are decoded in batches. This caps the batch size in bytes times the number of languages.
_DECODING_BUDGET = 16 << 20

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})


@dataclass(frozen=True)
class LanguageModel:
    """A Naive Bayes model with a log prior, excluded scripts and feature weights per language."""

    languages: tuple[str, ...]
    priors: np.ndarray
    ruled_out: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_languages: int = 256) -> Self:
        """Fit on the n-gram counts of ``text`` per ``lang``, ignoring rows where either is null.

        The model takes one megabyte per language regardless of corpus size. Raises ``ValueError``
        if there are more than ``max_languages`` distinct labels. With no labels, the model always
        predicts ``und``.
        """
        labelled_df = docs.select("lang", "text").where("lang IS NOT NULL")
        language_rows = labelled_df.select("lang").distinct().take(max_languages + 1)
        if len(language_rows) > max_languages:
            raise ValueError(f"The labels name more than {max_languages} languages.")
        languages = tuple(sorted(row.lang for row in language_rows)) or (UNDETERMINED,)
        index_expr = f"array_position({array_literal(languages)}, lang) - 1"
        totals = (
            labelled_df.select(*aliased_columns(language=index_expr), "text")
            .mapInArrow(_count_features, "language int, feature int, count long")
            .groupBy("language", "feature")
            .sum("count")
            .toArrow()
        )
        language, feature, count = (column.to_numpy() for column in totals.columns)
        counts = np.zeros((len(languages), _FEATURES + _SCRIPTS), np.float32)
        counts[language, feature] = count
        return cls._from_counts(languages, counts[:, :_FEATURES], counts[:, _FEATURES:])

    @classmethod
    def _from_counts(
        cls,
        languages: tuple[str, ...],
        feature_counts: np.ndarray,
        script_counts: np.ndarray,
    ) -> Self:
        word_counts = script_counts.sum(axis=1)
        uses_script = script_counts > _MIN_SCRIPT_SHARE * word_counts[:, None]
        probs = feature_counts / np.maximum(
            feature_counts.sum(axis=1, keepdims=True), 1
        )
        mean_probs = probs.mean(axis=0)
        lift = np.divide(
            probs, mean_probs, out=np.ones_like(probs), where=mean_probs > 0
        )
        weights = np.log((1 - _SMOOTHING) * lift + _SMOOTHING) / _OVERLAP
        priors = np.log((word_counts + 1) / (word_counts + 1).sum())
        return cls(languages, priors, uses_script.any(axis=0) & ~uses_script, weights)

    def identify(self, docs: DataFrame, switch_penalty: float = 12.0) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``score`` and ``spans`` per row, using only its full text.

        Each span has a ``start`` and an exclusive ``end``, in code points, and a ``lang``. The
        document's language is the one with the most letters, with ties broken alphabetically. Its
        ``score`` is that language's fraction of the letters times the probability that those
        letters are in that language. ``switch_penalty`` is the log-likelihood gain required to
        switch languages.

        A text that is null or has no letters is labelled ``und``, with score 0 and no spans. A
        script that no language uses excludes no language. Duplicate rows and rows with a null id
        are labelled normally, other columns are ignored, and an empty corpus returns no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        chunk_bytes = _DECODING_BUDGET // max(len(self.languages), 4)

        def label_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice, _ in iter_text_chunks(batch["text"], chunk_bytes):
                    columns = broadcast_model.value._label(
                        batch["text"][row_slice], switch_penalty
                    )
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][row_slice], **columns}
                    )

        spans_type = "array<struct<start: long, end: long, lang: string>>"
        return docs.select(
            *aliased_columns(doc_id="bigint(doc_id)"), "text"
        ).mapInArrow(
            label_batches, f"doc_id long, lang string, score double, spans {spans_type}"
        )

    def _label(self, texts: pa.Array, switch_penalty: float) -> dict[str, pa.Array]:
        scored_chunks = [
            self._score_words(chunk) for _, chunk in iter_text_chunks(texts, 1 << 18)
        ]
        scores, word_counts, starts, ends = map(
            np.concatenate, zip(*scored_chunks, strict=True)
        )
        scores[(np.cumsum(word_counts) - word_counts)[word_counts > 0]] += self.priors
        labels = viterbi(scores, word_counts, switch_penalty)

        doc_indices = np.repeat(np.arange(len(texts)), word_counts)
        first_words = np.flatnonzero(
            run_start_mask(labels) | run_start_mask(doc_indices)
        )
        last_words = first_words + np.diff(first_words, append=len(labels)) - 1
        doc_indices = doc_indices[first_words]
        labels = labels[first_words]
        letter_counts, logits = np.zeros((2, len(texts), len(self.languages)))
        np.add.at(
            letter_counts,
            (doc_indices, labels),
            np.add.reduceat(ends - starts, first_words),
        )
        doc_labels = letter_counts.argmax(axis=1)
        is_dominant = labels == doc_labels[doc_indices]
        np.add.at(
            logits,
            doc_indices[is_dominant],
            np.add.reduceat(scores, first_words, dtype=float)[is_dominant],
        )
        dominant_logits = logits[np.arange(len(texts)), doc_labels]
        confidence = np.exp(
            np.minimum(dominant_logits - np.logaddexp.reduce(logits, axis=1), 0)
        )

        label_names = pa.array([*self.languages, UNDETERMINED])
        span_columns = [starts[first_words], ends[last_words], label_names.take(labels)]
        return {
            "lang": label_names.take(
                np.where(word_counts > 0, doc_labels, len(self.languages))
            ),
            "score": confidence
            * letter_counts.max(axis=1)
            / np.maximum(letter_counts.sum(axis=1), 1),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(doc_indices, np.arange(len(texts) + 1)),
                pa.StructArray.from_arrays(span_columns, fields=list(_SPAN_TYPE)),
            ),
        }

    def _score_words(self, texts: Sequence[bytes]) -> tuple[np.ndarray, ...]:
        """Return per-language word scores, word counts per text, and word start and end offsets."""
        words = _WordFeatures(texts)
        scores = np.empty((len(words.starts), len(self.languages)), np.float32)
        for language, weights in enumerate(self.weights):
            is_excluded = self.ruled_out[language].take(words.scripts)
            if not is_excluded.all():
                letter_scores = sum(weights.take(ngrams) for ngrams in words.ngrams)
                scores[:, language] = words.total(letter_scores) + weights.take(
                    words.identities
                )
            scores[is_excluded, language] = _RULED_OUT
        return scores, words.counts, words.starts, words.starts + words.lengths


def viterbi(
    scores: np.ndarray, word_counts: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the best label for each word, given a score row per word and a word count per text.

    Decoding is vectorised across texts, one word position per step. Texts are sorted by descending
    length so that those still active at each step form a contiguous block of rows.
    """
    ranks = np.argsort(np.argsort(-word_counts, kind="stable"))
    batch_sizes = len(word_counts) - np.cumsum(np.bincount(word_counts))[:-1]
    offsets = np.cumsum(batch_sizes) - batch_sizes
    packed_indices = offsets[
        concat_ranges(np.zeros_like(word_counts), word_counts)
    ] + np.repeat(ranks, word_counts)
    steps = list(zip(offsets.tolist(), batch_sizes.tolist(), strict=True))

    # Forward pass: score the best path ending in each label, relative to the best path overall.
    path_scores = np.empty_like(scores)
    path_scores[packed_indices] = scores
    prev_scores = np.zeros((len(word_counts), scores.shape[1]), scores.dtype)
    for offset, batch_size in steps:
        step_scores = path_scores[offset : offset + batch_size]
        step_scores += prev_scores[:batch_size]
        step_scores -= np.maximum.reduce(step_scores, axis=1, keepdims=True)
        prev_scores = np.maximum(step_scores, -switch_penalty)

    labels = path_scores.argmax(axis=1)
    keep_label = (path_scores >= -switch_penalty).ravel()
    row_offsets = np.arange(0, scores.size, scores.shape[1])
    next_labels = labels[:0]
    for offset, batch_size in reversed(steps):
        row_slice = slice(offset, offset + len(next_labels))
        np.copyto(
            labels[row_slice],
            next_labels,
            where=keep_label[row_offsets[row_slice] + next_labels],
        )
        next_labels = labels[offset : offset + batch_size]
    return labels[packed_indices]


class _WordFeatures:
    """The words in a batch of texts and their case-insensitive hashed features.

    Attributes:
        counts: Number of words in each text.
        starts, lengths, scripts, identities: Each word's offset in its text, length, script and
            whole-word feature index.
        ngrams: The feature index at each letter of each word, for character n-grams of size 1 to 3.
    """

    def __init__(self, texts: Sequence[bytes]):
        script_table, lowercase_table, is_letter = _build_character_tables()
        decoded = [text.decode(errors="replace") for text in texts]
        joined = " ".join(["", *decoded, ""]).encode("utf-32-le")
        code_points = np.frombuffer(joined, np.uint32).astype(np.intp)
        scripts = script_table.take(code_points)
        run_starts = np.flatnonzero(run_start_mask(scripts))
        # Combining marks can be part of a word, but a word needs at least one letter.
        letter_runs = np.flatnonzero(
            np.logical_or.reduceat(is_letter.take(code_points), run_starts)
        )
        starts = run_starts[letter_runs]
        self.lengths = run_starts[letter_runs + 1] - starts
        self.scripts = scripts[starts]
        offsets = np.cumsum([1, *(len(text) + 1 for text in decoded)])
        self.counts = np.diff(np.searchsorted(starts, offsets))
        self.starts = starts - np.repeat(offsets[:-1], self.counts)
        self._heads = np.cumsum(self.lengths) - self.lengths

        characters = lowercase_table.take(code_points)
        letter_indices = concat_ranges(starts, self.lengths)
        hashes = np.zeros(len(letter_indices), np.uint32)
        self.ngrams = []
        for indices in (letter_indices, letter_indices - 1, letter_indices + 1):
            hashes = (
                (hashes ^ (hashes >> 15)) + characters.take(indices)
            ) * _MULTIPLIER
            self.ngrams.append(_feature_indices(hashes))
        self.identities = _feature_indices(self.total(hashes) * _MULTIPLIER)

    def total(self, letter_values: np.ndarray) -> np.ndarray:
        """Sum per-letter values within each word."""
        return np.add.reduceat(letter_values, self._heads, dtype=letter_values.dtype)


def _feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (32 - _FEATURE_BITS)).astype(np.intp)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's features per language. Per-script word counts start at ``_FEATURES``."""
    counts = defaultdict(lambda: np.zeros(_FEATURES + _SCRIPTS, np.int64))
    for chunk, texts in iter_row_chunks(batches):
        languages = chunk["language"].to_numpy()
        for language in np.unique(languages):
            words = _WordFeatures(
                [texts[i] for i in np.flatnonzero(languages == language)]
            )
            script_features = words.scripts.astype(np.intp) + _FEATURES
            for features in (*words.ngrams, words.identities, script_features):
                np.add.at(counts[language], features, 1)
    for language, totals in counts.items():
        indices = np.flatnonzero(totals).astype(np.int32)
        columns = {
            "language": np.full_like(indices, language),
            "feature": indices,
            "count": totals[indices],
        }
        yield pa.record_batch(columns)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the script, lowercase and is-letter lookup tables, indexed by code point.

    The script and lowercase entries are 0 for non-word characters.
    """
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in range(0x40000)]
    )
    word_chars = np.flatnonzero((categories == "L") | (categories == "M"))
    script_table = np.zeros(sys.maxunicode + 1, np.uint8)
    script_table[word_chars] = _SCRIPTS - 1
    for script, ranges in enumerate(_SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            script_table[word_chars[(first <= word_chars) & (word_chars <= last)]] = (
                script
            )
    lowercase_table = np.zeros(len(script_table), np.uint32)
    is_letter = np.zeros(len(script_table), bool)
    lowercase_table[word_chars] = [
        ord(chr(code_point).lower()[0]) for code_point in word_chars.tolist()
    ]
    is_letter[: len(categories)] = categories == "L"
    return script_table, lowercase_table, is_letter
