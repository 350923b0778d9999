"""Match free-text remittance notes to the open invoices they reference."""

from pyspark.sql import DataFrame

from duebook.functions.expressions import derive, literal, aliased_columns
from duebook.functions.text import match_key
from duebook.operators.grouping import SkewAwareGrouping, join_lookup
from duebook.operators.ordered import OrderedGroups
from duebook.sources.scratch import materialize, reusable
from duebook.treasury.bank import ACCOUNT_KEYS

# A shorter suffix could be a day or a count, so it is accepted only if the matched bills sum to
# the payment amount.
_MIN_REFERENCE_LENGTH = 4

_SEPARATOR_PATTERN = literal(r"[\s,;/]+")


def find_referenced_bills(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Return the referenced bills (``quoted``) and their ``quoted_total`` per ``payment_id``.

    A note may contain an invoice number, a full reference or any suffix of a reference.
    Punctuation is ignored. Each n-gram resolves to the latest matching bill, and matches nested
    inside a longer match are dropped.
    """
    ngrams = materialize(_extract_ngrams(payments, bills))
    alias_lengths = ngrams.groupBy("vendor_num").agg(
        *aliased_columns(lengths="collect_set(length(alias))")
    )
    suffixes = "transform(lengths, size -> right(reference, size))"
    is_strong_match = (
        f"length(alias) >= {_MIN_REFERENCE_LENGTH} OR alias IN (reference, number)"
    )
    candidates = (
        join_lookup(bills, alias_lengths, ["vendor_num"])
        .transform(
            derive, reference=match_key("reference"), number=match_key("invoice_num")
        )
        .transform(derive, alias=f"explode(array_union({suffixes}, array(number)))")
        .where("alias IS NOT NULL")
        .transform(derive, is_telling=is_strong_match)
        .select(
            "vendor_num",
            "alias",
            "day",
            *aliased_columns(offer="struct(is_telling, bill, currency)"),
        )
    )
    is_nested = "other.first <= hit.first AND other.last >= hit.last AND other != hit"

    def distinct_bills(hits_expr: str) -> str:
        return f"array_distinct({hits_expr}.found.bill)"

    def sum_balances(bills_expr: str) -> str:
        zero = "CAST(0 AS decimal(38,2))"
        return f"aggregate({bills_expr}, {zero}, (sum, bill) -> sum + bill.balance)"

    strong_matches = distinct_bills("filter(hits, hit -> hit.found.is_telling)")
    return (
        join_as_of(ngrams, candidates, ["vendor_num", "alias"])
        .where("coalesce(found.currency = currency, true)")
        .groupBy("payment_id", "amount")
        .agg(*aliased_columns(hits="collect_list(struct(first, last, found))"))
        .transform(
            derive, hits=f"filter(hits, hit -> NOT exists(hits, other -> {is_nested}))"
        )
        .transform(derive, quoted=distinct_bills("hits"))
        .transform(
            derive,
            quoted=f"IF({sum_balances('quoted')} = amount, quoted, {strong_matches})",
        )
        .where("size(quoted) > 0")
        .select(
            "payment_id",
            "quoted",
            *aliased_columns(quoted_total=sum_balances("quoted")),
        )
    )


def join_as_of(
    payments: DataFrame, candidates: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each payment to the latest candidate with the same keys on or before its ``day``.

    ``found`` holds that candidate's ``offer`` value, and ``offers`` is the number of candidates
    up to that day. Unmatched payments are dropped.
    """
    events = reusable(candidates.unionByName(payments, allowMissingColumns=True))
    return (
        OrderedGroups.of(
            events, SkewAwareGrouping.measure(events, *join_keys), "day", "offer"
        )
        .with_previous(found="offer")
        .with_running_sums(offers="int(offer IS NOT NULL)")
        .rows.where("payment_id IS NOT NULL AND found IS NOT NULL")
    )


def _extract_ngrams(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Extract the word n-grams in each note that could be a bill's ``alias``.

    ``first`` and ``last`` are word positions. An n-gram may exceed the maximum word count of the
    vendor's references by one, to allow for a hyphen typed as a space.
    """
    max_word_counts = bills.groupBy("vendor_num").agg(
        *aliased_columns(
            most_words=f"max(size(split(coalesce(reference, ''), {_SEPARATOR_PATTERN})))"
        )
    )
    notes = derive(
        payments, words=f"split(remittance_text, {_SEPARATOR_PATTERN})"
    ).where("words IS NOT NULL")
    alias = match_key("array_join(slice(words, first, last - first + 1), '')")
    return (
        join_lookup(notes, max_word_counts, ["vendor_num"])
        .transform(derive, first="explode(sequence(1, size(words)))")
        .transform(
            derive,
            last="explode(sequence(first, least(first + most_words, size(words))))",
        )
        .select(
            "payment_id",
            *ACCOUNT_KEYS,
            "amount",
            "day",
            "first",
            "last",
            *aliased_columns(alias=alias),
        )
        .where("alias RLIKE '[0-9]'")
    )
