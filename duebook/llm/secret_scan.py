"""Detect and redact credentials using known formats and a randomness score.

Three patterns match password and token assignments, cloud access keys and long hexadecimal keys.
Other long tokens are scored by two character-level Markov models, one of random strings and one of
ordinary identifiers, and are flagged if they are far more likely under the random model.

Training and scanning use only built-in Spark functions. The model is inlined as a small literal
lookup table, so scanning requires no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.functions.expressions import (
    array_literal,
    derive,
    literal,
    aliased_columns,
)
from duebook.llm.corpus import let, sample_texts, unnest_document, nest_document
from duebook.llm.text_spans import match_spans, replace_spans, prefix_scan

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Maps each known format to its regex and a SQL predicate that the match, ``found``, must satisfy.
KNOWN_FORMATS = {
    "assign": (
        _ASSIGNMENT_PATTERN,
        f"length(regexp_extract(found, {literal(_ASSIGNMENT_PATTERN)}, 2)) >= 8",
    ),
    "access": ("AKIA[A-Z0-9]{12,}", "true"),
    "hex": ("[0-9a-f]{32,}", "true"),
}
RANDOM = "random"
REDACTED = "[REDACTED]"

# Prefilter for assignments: the trailing value is much faster to match than the leading name.
_ASSIGNED_VALUE_PATTERN = r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}"""
# Minimum length of the other known formats, which contain only token characters.
_MIN_KEY_LENGTH = 16

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/",
    "_",
    "-",
)
_CLASS_BY_CHARACTER = {
    char: char_class for char_class in _CHARACTER_CLASSES for char in char_class
}
# List characters explicitly: Java's regex engine uses one bit set for them but tests ranges in turn.
_TOKEN_CHARACTER = f"[{''.join(_CHARACTER_CLASSES)}]"
# The lookup table has a row and a column for each code point, including those tokens never use.
_CODE_POINTS = range(ord(min(_CLASS_BY_CHARACTER)), ord(max(_CLASS_BY_CHARACTER)) + 1)


@dataclass(frozen=True)
class SecretScanner:
    """A trained secret scanner.

    Attributes:
        log_ratios: For each character bigram, the log ratio of its transition probability in random
            strings to its transition probability in identifiers.
        min_length: Minimum length for a token to be scored.
        threshold: Minimum log-likelihood ratio for a token to be flagged as a secret.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    threshold: float = 6.0

    @classmethod
    def fit(cls, samples: DataFrame) -> Self:
        """Train both models on the ``token`` and ``is_random`` columns of all samples.

        Rows with a null are ignored. Without samples, the scanner detects only the known formats.
        """
        bigrams_expr = f"regexp_extract_all(token, '(?=({_TOKEN_CHARACTER}{{2}}))')"
        bigram_counts = (
            samples.where("is_random IS NOT NULL")
            .select("is_random", *aliased_columns(pair=f"explode({bigrams_expr})"))
            .groupBy("is_random", "pair")
            .count()
            .collect()
        )
        random_probs, identifier_probs = (
            _estimate_transition_probabilities(
                {
                    row.pair: row["count"]
                    for row in bigram_counts
                    if row.is_random == label
                }
            )
            for label in (True, False)
        )
        bigrams = (
            chr(first) + chr(second)
            for first in _CODE_POINTS
            for second in _CODE_POINTS
        )
        return cls(
            tuple(
                math.log(random_probs.get(pair, 1) / identifier_probs.get(pair, 1))
                for pair in bigrams
            )
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``spans`` of detected secrets, scanning each row independently.

        A span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
        Spans are sorted by start, then in ``KNOWN_FORMATS`` order, and different kinds may overlap.
        A ``random`` span is reported unless a known format covers it. Null text has no spans.
        Texts are scanned in full, other columns are ignored, and an empty corpus returns no rows.
        """
        return self._with_spans(docs.select("doc_id", "text")).drop("text")

    def redact(self, docs: DataFrame, replacement: str = REDACTED) -> DataFrame:
        """Replace secrets, keeping all rows and columns. Null or secret-free text is unchanged."""
        scanned = self._with_spans(nest_document(docs, text="text"))
        return unnest_document(
            scanned, expr(replace_spans("text", "spans", replacement))
        )

    def log_likelihood_ratio(self, token: str) -> str:
        """Build a SQL expression that scores a token of at least two token characters."""
        ratios_csv = ",".join(f"{ratio:.3f}" for ratio in self.log_ratios)
        table = f"CAST(split('{ratios_csv}', ',') AS array<double>)"
        index = f"codes[place - 1] * {len(_CODE_POINTS)} + codes[place]"
        return let(
            "codes",
            f"transform(split({token}, ''), character -> ascii(character) - {_CODE_POINTS.start})",
            f"aggregate(sequence(1, size(codes) - 1), 0D, (sum, place) -> sum + {table}[{index}])",
        )

    def _with_spans(self, df: DataFrame) -> DataFrame:
        """Add ``spans``, extracting long tokens in one pass and searching those for keys."""
        min_length = max(self.min_length, 2)
        long_token_regex = literal(_token_pattern(min(min_length, _MIN_KEY_LENGTH)))
        long_tokens = (
            f"array_join(regexp_extract_all(text, {long_token_regex}, 0), ' ')"
        )
        is_random = (
            f"{self.log_likelihood_ratio('found')} >= {literal(float(self.threshold))}"
        )
        detectors = KNOWN_FORMATS | {RANDOM: (_token_pattern(min_length), is_random)}
        excerpts = dict.fromkeys(detectors, "long_tokens")
        excerpts["assign"] = (
            f"IF(text RLIKE {literal(_ASSIGNED_VALUE_PATTERN)}, text, '')"
        )
        spans_per_kind = ", ".join(
            f"transform({match_spans('text', pattern, predicate, excerpts[kind])}, "
            f"span -> struct(span.start AS start, {rank} AS rank, span.end AS end))"
            for rank, (kind, (pattern, predicate)) in enumerate(detectors.items())
        )
        ranked_spans = let(
            "long_tokens", long_tokens, f"sort_array(concat({spans_per_kind}))"
        )
        should_report = f"span.rank < {len(KNOWN_FORMATS)} OR number = 0 OR span.end > reach[number - 1]"
        filtered_spans = let(
            "reach",
            prefix_scan("ranked.end", "greatest({0}, {1})"),
            f"filter(ranked, (span, number) -> {should_report})",
        )
        kind = f"{array_literal(detectors)}[span.rank]"
        spans = (
            f"transform(IF(size(ranked) > 1, {filtered_spans}, ranked), "
            f"span -> struct({kind} AS kind, span.start AS start, span.end AS end))"
        )
        return derive(df, spans=let("ranked", ranked_spans, spans))


def bootstrap_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate synthetic samples for ``SecretScanner.fit`` when no labelled data is available.

    Samples up to ``max_documents`` documents by id hash. Negative examples are three-word phrases
    formatted in common identifier styles. Positive examples are the hashes of those phrases in
    common key encodings.
    """
    phrase_regex = literal(r"(?<!\S)(?:[A-Za-z]{2,12} ){2}[A-Za-z]{2,12}(?![^\s.,])")
    identifier_styles = (
        "replace(phrase, ' ')",
        "upper(replace(phrase, ' '))",
        "replace(initcap(phrase), ' ')",
        "left(phrase, 1) || substr(replace(initcap(phrase), ' '), 2)",
        "replace(initcap(phrase), ' ') || number % 100",
        "replace(phrase, ' ', '_')",
        "upper(replace(phrase, ' ', '_'))",
        "replace(phrase, ' ', '_') || '_' || number",
        "replace(phrase, ' ', '-') || '-' || number",
        "number || '/' || replace(phrase, ' ', '/')",
    )
    key_styles = (
        "base64(unhex(digest))",
        "translate(base64(unhex(digest)), '+/', '-_')",
        "translate(base64(unhex(digest)), '+/', '')",
        "upper(translate(base64(unhex(digest)), '+/', ''))",
        "lower(translate(base64(unhex(digest)), '+/', ''))",
        "digest",
        "upper(digest)",
    )

    def choose_style(styles: tuple[str, ...]) -> str:
        return f"elt(int(number % {len(styles)}) + 1, {', '.join(styles)})"

    samples_expr = f"stack(2, {choose_style(identifier_styles)}, false, {choose_style(key_styles)}, true)"
    return (
        sample_texts(docs, docs.select("doc_id").distinct(), max_documents)
        .select(
            *aliased_columns(
                phrase=f"explode(regexp_extract_all(text, {phrase_regex}, 0))"
            )
        )
        .select(
            *aliased_columns(
                phrase="lower(phrase)", number="crc32(phrase)", digest="sha1(phrase)"
            )
        )
        .selectExpr(f"{samples_expr} AS (token, is_random)")
    )


def _token_pattern(min_length: int) -> str:
    """Build a regex matching a maximal run of at least ``min_length`` token characters."""
    return f"{_TOKEN_CHARACTER}{{{min_length},}}"


def _estimate_transition_probabilities(counts: Mapping[str, int]) -> dict[str, float]:
    """Estimate P(second | first) for each character bigram.

    Interpolates a character-level estimate (weight 1/3) with a class-level one (weight 2/3), such
    as a digit after an uppercase letter. This keeps words in unseen languages from looking random.
    """
    char_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_totals[_CLASS_BY_CHARACTER[first]] += count
        class_pair_counts[
            _CLASS_BY_CHARACTER[first], _CLASS_BY_CHARACTER[second]
        ] += count

    def estimate_probability(first: str, second: str) -> float:
        first_class = _CLASS_BY_CHARACTER[first]
        second_class = _CLASS_BY_CHARACTER[second]
        count_per_char = class_pair_counts[first_class, second_class] / len(
            second_class
        )
        class_prob = (count_per_char + 1) / (
            class_totals[first_class] + len(_CLASS_BY_CHARACTER)
        )
        char_prob = (counts.get(first + second, 0) + class_prob) / (
            char_totals[first] + 1
        )
        return (2 * class_prob + char_prob) / 3

    return {
        "".join(pair): estimate_probability(*pair)
        for pair in product(_CLASS_BY_CHARACTER, repeat=2)
    }
