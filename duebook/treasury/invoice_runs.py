"""Find the run of consecutive open invoices whose balances sum to a payment amount.

Prefix sums over an account's balances give each invoice a start and end offset. Checking for a run
from a given ``start`` then takes one lookup, for an invoice that ends at ``start + amount``, so
runs can be of any length. Likely start offsets are tried first, followed by an exhaustive search.
"""

from functools import reduce

from pyspark.sql import DataFrame

from duebook.functions.expressions import derive, aliased_columns
from duebook.functions.money import cast_to_total
from duebook.operators.grouping import SkewAwareGrouping, join_lookup
from duebook.operators.ordered import OrderedGroups
from duebook.sources.scratch import materialize, reusable
from duebook.treasury.bank import ACCOUNT_KEYS
from duebook.treasury.remittance_notes import join_as_of
from duebook.treasury.run_search import find_unique_runs

# Reason codes for candidate start offsets, from strongest to weakest evidence.
AT_QUOTED_BILL = 1
WHERE_PAYING_LEFT_OFF = 2
AMONG_OTHER_BILLS = 3
ANYWHERE = 4

# Runs up to this length are enumerated and matched on their total. They take priority over longer
# runs that have no likely start offset.
_LISTED_RUN_LENGTH = 5

_PAYMENT_COLUMNS = ("payment_id", *ACCOUNT_KEYS, "amount", "day")


def build_payable_queue(bills: DataFrame) -> DataFrame:
    """Add ``bill_start`` and ``bill_end`` offsets to each account's payable bills, in entry order."""
    payable = bills.where("is_payable AND currency IS NOT NULL").drop("reference")
    return (
        OrderedGroups.of(
            payable, SkewAwareGrouping.measure(payable, *ACCOUNT_KEYS), "invoice_num"
        )
        .with_running_sums(turn="1", owed="balance")
        .with_group_sums(turns="1")
        .derive(
            bill_start=cast_to_total("owed - balance"), bill_end=cast_to_total("owed")
        )
        .rows.withColumnRenamed("day", "posted")
    )


def find_runs(lump_payments: DataFrame, queue: DataFrame) -> DataFrame:
    """Return ``payment_id``, ``bill`` and the ``reason`` code for each bill in a matched run.

    The search covers payments whose remittance note does not add up to their amount. Candidate runs
    start or end at a referenced bill, or start at the account's first bill, at the end of the
    previous settlement, or at a bill posted since the last unmatched payment. The strongest reason
    must yield exactly one run, with all bills posted by the payment date. Each match is a
    settlement that later payments can continue from, so the search is iterative.

    Payments that remain unmatched fall back to an exhaustive search from every bill in the account,
    which accepts a run of any length if it is the only one that sums to the amount.
    """
    references = lump_payments.select(
        *_PAYMENT_COLUMNS, "quoted_total", *aliased_columns(bill="explode(quoted)")
    )
    referenced_bills = materialize(
        join_lookup(references, queue, [*ACCOUNT_KEYS, "bill"])
    )
    settled = referenced_bills.where("quoted_total = amount").select(
        *_PAYMENT_COLUMNS, "bill_end"
    )
    pending = lump_payments.where("NOT quoted_total <=> amount").select(
        *_PAYMENT_COLUMNS
    )
    reference_starts = derive(
        referenced_bills, start="explode(array(bill_start, bill_end - amount))"
    )
    initial_starts = [
        _select_candidate_starts(
            reference_starts.where("quoted_total != amount"), "start", AT_QUOTED_BILL
        ),
        _select_candidate_starts(pending, "0", WHERE_PAYING_LEFT_OFF),
        _starts_of_listed_runs(pending, queue),
    ]
    runs = []
    unmatched = pending
    fallback_done = False
    while True:
        candidate_starts = [
            *initial_starts,
            _starts_after_settlements(pending, settled),
            _starts_at_new_bills(pending, queue),
        ]
        matches = materialize(
            _select_best_runs(reduce(DataFrame.union, candidate_starts), queue)
        )
        if not fallback_done and matches.isEmpty():
            fallback_starts = _select_candidate_starts(
                find_unique_runs(unmatched, queue), "start", ANYWHERE
            )
            matches = materialize(_select_best_runs(fallback_starts, queue))
            fallback_done = True
        runs.append(matches)
        if matches.isEmpty():
            return reduce(DataFrame.union, runs).select("payment_id", "bill", "reason")
        settled = settled.union(matches.select(*settled.columns))
        unmatched = materialize(unmatched.join(matches, "payment_id", "left_anti"))
        matched_accounts = matches.select(*ACCOUNT_KEYS).distinct()
        pending = materialize(
            join_lookup(unmatched, matched_accounts, ACCOUNT_KEYS, "left_semi")
        )
        initial_starts = []


def _select_candidate_starts(payments: DataFrame, start: str, reason: int) -> DataFrame:
    return payments.select(
        *_PAYMENT_COLUMNS,
        *aliased_columns(start=cast_to_total(start), reason=str(reason)),
    )


def _starts_after_settlements(pending: DataFrame, settled: DataFrame) -> DataFrame:
    """Return candidate starts at the last settlement's end, and at that offset plus payments since.

    The second offset matches a whole series of statement payments in one iteration.
    """
    events = reusable(pending.unionByName(settled, allowMissingColumns=True))
    sort_keys = "day", "payment_id", "bill_end"
    with_starts = (
        OrderedGroups.of(
            events, SkewAwareGrouping.measure(events, *ACCOUNT_KEYS), *sort_keys
        )
        .with_running_sums(paid="IF(bill_end IS NULL, amount, 0)")
        .with_previous(last="IF(bill_end IS NULL, NULL, struct(bill_end, paid))")
        .where("bill_end IS NULL")
        .derive(
            end=cast_to_total("last.bill_end"),
            since=cast_to_total("paid - amount - nvl(last.paid, 0)"),
        )
        .derive(start="explode(array(end, end + since))")
    )
    return _select_candidate_starts(with_starts.rows, "start", WHERE_PAYING_LEFT_OFF)


def _starts_at_new_bills(pending: DataFrame, queue: DataFrame) -> DataFrame:
    """Return each bill's start as a candidate for the first pending payment after its posting."""
    bills = join_lookup(
        queue, pending.select(*ACCOUNT_KEYS).distinct(), ACCOUNT_KEYS, "left_semi"
    )
    events = reusable(
        bills.select(
            *ACCOUNT_KEYS, "bill_start", *aliased_columns(day="posted")
        ).unionByName(pending, allowMissingColumns=True)
    )
    sort_keys = "day", "bill_start", "payment_id"
    with_next_payment = (
        OrderedGroups.of(
            events, SkewAwareGrouping.measure(events, *ACCOUNT_KEYS), *sort_keys
        )
        .with_next(
            payment=f"IF(payment_id IS NULL, NULL, struct({', '.join(_PAYMENT_COLUMNS)}))"
        )
        .rows.where("bill_start IS NOT NULL AND payment IS NOT NULL")
    )
    return _select_candidate_starts(
        with_next_payment.select("payment.*", "bill_start"),
        "bill_start",
        AMONG_OTHER_BILLS,
    )


def _starts_of_listed_runs(pending: DataFrame, queue: DataFrame) -> DataFrame:
    end_position = (
        f"explode(sequence(turn, least(turn + {_LISTED_RUN_LENGTH - 1}, turns)))"
    )
    run_window = (
        f"OVER (PARTITION BY {', '.join(ACCOUNT_KEYS)}, last_turn ORDER BY turn DESC)"
    )
    run_columns = aliased_columns(
        amount=f"sum(balance) {run_window}",
        day=f"max(posted) {run_window}",
        offer="bill_start",
    )
    runs = derive(queue, last_turn=end_position).select(*ACCOUNT_KEYS, *run_columns)
    unique_matches = join_as_of(pending, runs, [*ACCOUNT_KEYS, "amount"]).where(
        "offers = 1"
    )
    return _select_candidate_starts(unique_matches, "found", AMONG_OTHER_BILLS)


def _select_best_runs(candidate_starts: DataFrame, queue: DataFrame) -> DataFrame:
    """Return the bills in each payment's best run among the candidate start offsets."""
    intervals = materialize(
        derive(candidate_starts, end=cast_to_total("start + amount"))
    )
    bill_starts = queue.select(
        *ACCOUNT_KEYS, *aliased_columns(start="bill_start", first_turn="turn")
    )
    bill_ends = queue.select(
        *ACCOUNT_KEYS, "posted", *aliased_columns(end="bill_end", last_turn="turn")
    )
    end_matches = reusable(
        join_lookup(intervals, bill_ends, [*ACCOUNT_KEYS, "end"]).where("posted <= day")
    )
    run_positions = reusable(
        join_lookup(end_matches, bill_starts, [*ACCOUNT_KEYS, "start"])
        .groupBy(*_PAYMENT_COLUMNS)
        .agg(
            *aliased_columns(
                run="min(struct(reason, first_turn, last_turn))",
                rival="min_by(first_turn, struct(reason, -first_turn))",
            )
        )
        .where("rival = run.first_turn")
        .select(*_PAYMENT_COLUMNS, "run.*")
        .transform(derive, turn="explode(sequence(first_turn, last_turn))")
    )
    run_bills = join_lookup(run_positions, queue, [*ACCOUNT_KEYS, "turn"])
    return (
        SkewAwareGrouping.measure(run_positions, "payment_id")
        .with_aggregates(run_bills, all_posted="max(posted)")
        .where("all_posted <= day")
        .select(*_PAYMENT_COLUMNS, "reason", "bill", "bill_end")
    )
