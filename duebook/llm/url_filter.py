"""Classify pages by URL using site rules, falling back to a weighted vocabulary.

An Aho-Corasick automaton matches all terms in a single pass over the URL, regardless of vocabulary
size. Classification reads only the URL column and requires no shuffle.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from duebook.functions.expressions import derive, first_match, literal, aliased_columns
from duebook.llm.corpus import lower_ascii, unnest_document, nest_document

ALLOW, BLOCK = "allow", "block"

# The host follows the first "://", and the path runs up to the query or the fragment.
_URL_PARTS = literal("://([^/?#]*)([^?#]*)")
HOST = lower_ascii(f"coalesce(regexp_extract(url, {_URL_PARTS}, 1), '')")
PATH = f"coalesce(regexp_extract(url, {_URL_PARTS}, 2), '')"

# Default vocabulary for adult, gambling, pharmacy and link spam sites. Strict terms have no benign
# use in a URL. Soft terms do, so the more common ones have lower weights.
_STRICT_TERMS = (
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)
_SOFT_TERMS = {
    **dict.fromkeys(("adult", "escort", "nude", "sex", "webcam"), 1.0),
    **dict.fromkeys(("bet", "bets", "betting", "jackpot", "poker", "slots"), 1.0),
    **dict.fromkeys(("keygen", "payday", "pharmacy", "pills", "replica", "spam"), 1.0),
    **dict.fromkeys(
        ("ads", "bonus", "cheap", "dating", "farm", "free", "loans", "win"), 0.5
    ),
}


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    """Blocks a URL on any strict term, or when its distinct soft terms' weights reach ``soft_limit``.

    Terms match only as whole words, with no letter immediately before or after. Matching is
    case-insensitive and runs on the percent-decoded URL.
    """

    strict: Collection[str] = _STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=_SOFT_TERMS.copy)
    soft_limit: float = 1.5

    def __post_init__(self):
        if self.soft_limit <= max(self.soft.values(), default=0):
            raise ValueError(
                "A soft term that reaches the limit alone should be a strict one."
            )

    def judge(self, url: str | None) -> dict:
        """Return the URL's distinct ``strict`` and ``soft`` terms, and whether to ``block`` it."""
        padded = f" {unquote(url or '').lower()} "
        matches = self._automaton.iter(padded) if len(self._automaton) else ()
        terms = {
            term
            for end_index, (term, length) in matches
            if not padded[end_index - length].isalpha()
            and not padded[end_index + 1].isalpha()
        }
        strict = sorted(terms - self._soft_only)
        soft = sorted(terms & self._soft_only)
        score = sum(self.soft[term] for term in soft)
        return {
            "strict": strict,
            "soft": soft,
            "block": bool(strict) or score >= self.soft_limit,
        }

    @cached_property
    def _soft_only(self) -> set[str]:
        return set(self.soft) - set(self.strict)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in (*self.soft, *self.strict):
            if normalized := term.strip().lower():
                automaton.add_word(normalized, (term, len(normalized)))
        automaton.make_automaton()
        return automaton


DEFAULT_VOCABULARY = Vocabulary()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and matched terms for each row.

    The longest matching rule applies, and block rules win ties. If no rule matches, ``rule`` is
    null and the vocabulary determines the verdict. URLs that are null or lack ``://`` have an empty
    host and path; null URLs are allowed. Each row is classified independently on its full URL, so
    duplicates get the same verdict. Other columns are ignored, and empty input returns no rows.
    """
    return _add_verdicts(pages.select("page_id", "url"), rules, vocabulary).select(
        "page_id",
        "host",
        "path",
        *aliased_columns(rule="rule.name", verdict="verdict"),
        *aliased_columns(strict_terms="terms.strict", soft_terms="terms.soft"),
    )


def filter_allowed_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, unchanged."""
    classified = _add_verdicts(nest_document(pages, url="url"), rules, vocabulary)
    return unnest_document(classified.where(col("verdict") == ALLOW))


def _add_verdicts(
    df: DataFrame, rules: Sequence[Rule], vocabulary: Vocabulary
) -> DataFrame:
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary)
    terms_type = pa.list_(pa.string())
    result_type = pa.struct(
        {"strict": terms_type, "soft": terms_type, "block": pa.bool_()}
    )

    @arrow_udf("strict array<string>, soft array<string>, block boolean")
    def find_terms(urls: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_vocabulary.value.judge, urls.to_pylist()), result_type
        )

    vocabulary_verdict = f"IF(terms.block, {literal(BLOCK)}, {literal(ALLOW)})"
    return (
        derive(df.withColumn("terms", find_terms("url")), host=HOST, path=PATH)
        .transform(derive, rule=_best_matching_rule(rules))
        .transform(derive, verdict=f"coalesce(rule.verdict, {vocabulary_verdict})")
    )


def _best_matching_rule(rules: Sequence[Rule]) -> str:
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule must {ALLOW} or {BLOCK}, not {', '.join(sorted(unknown))}."
        )
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    cases = [
        (
            f"endswith('.' || host, {literal('.' + host.lower())}) "
            f"AND startswith(path, {literal(path)})",
            f"struct({literal(host + path)} AS name, {literal(verdict)} AS verdict)",
        )
        for verdict, host, path in ranked_rules
    ]
    return first_match(
        cases, otherwise="CAST(NULL AS struct<name: string, verdict: string>)"
    )
