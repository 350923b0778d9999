"""Match payments that have no invoice number to open invoices.

Payments are matched by the invoice references in their remittance note or, failing that, to a run
of consecutive vendor invoices with the same total. They are then allocated to the invoice balances.
"""

from functools import reduce

from pyspark.sql import DataFrame

from duebook.enrichment.rules import IS_HELD, IS_PAID, IS_UNSETTLED
from duebook.functions.expressions import (
    derive,
    first_match,
    null_safe_flag,
    aliased_columns,
)
from duebook.operators.grouping import SkewAwareGrouping, join_lookup
from duebook.operators.ordered import OrderedGroups
from duebook.schema import MONEY_TYPE
from duebook.sources.scratch import materialize, reusable
from duebook.treasury.bank import ACCOUNT_KEYS
from duebook.treasury.invoice_runs import (
    WHERE_PAYING_LEFT_OFF,
    find_runs,
    build_payable_queue,
)
from duebook.treasury.remittance_notes import find_referenced_bills

# Priorities of remittance note matches (lower wins). Reason codes for runs fall between the two.
_NOTE_ADDS_UP, _NOTE_ONLY = 0, 9

_BILL_KEYS = ("vendor_num", "invoice_num")


def match_lump_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per lump-sum payment and matched invoice, with a null invoice if unmatched.

    Payments are applied to an invoice by match priority, then by date, so it can be paid in
    instalments but never twice. A payment's unallocated remainder is its ``unexplained_amount``.

    ``evidence`` is assigned after allocation. For a fully allocated payment it is
    ``note_and_amount`` if the referenced invoices are settled in full, ``statement`` for a run that
    starts the account or follows the last settlement, and ``amount`` for any other run. Otherwise
    it is ``note`` for referenced invoices, ``contested`` for a run partly covered by other
    payments, and ``none`` if nothing was allocated. Requires parsed dates.
    """
    lump_payments = materialize(
        payments.where("invoice_num IS NULL AND amount > 0")
        .selectExpr(
            "payment_id",
            *ACCOUNT_KEYS,
            "amount",
            "date(paid_at) AS day",
            "remittance_text",
        )
        .distinct()
    )
    bills = materialize(_get_open_bills(invoices, lump_payments))
    lump_payments = materialize(
        lump_payments.drop("remittance_text").join(
            find_referenced_bills(lump_payments, bills), "payment_id", "left"
        )
    )
    runs = find_runs(lump_payments, materialize(build_payable_queue(bills)))
    note_priority = f"IF(quoted_total = amount, {_NOTE_ADDS_UP}, {_NOTE_ONLY})"
    candidates = lump_payments.join(runs, "payment_id", "left").selectExpr(
        "payment_id",
        "vendor_num",
        "day",
        "amount",
        f"coalesce(reason, {note_priority}) AS strength",
        "inline(IF(bill IS NULL, quoted, array(bill)))",
    )
    return _build_match_report(lump_payments, _allocate(materialize(candidates)))


def _get_open_bills(invoices: DataFrame, lump_payments: DataFrame) -> DataFrame:
    """Return one row per unsettled invoice number for vendors that received a lump-sum payment."""
    aggregations = aliased_columns(
        currency="min(currency)",
        day="min(coalesce(posting_date, invoice_date, DATE '0001-01-01'))",
        reference="min(invoice_reference)",
        balance="max(invoice_amount - amount_paid)",
        is_payable=f"bool_or(NOT {IS_HELD} AND NOT {null_safe_flag(IS_PAID)})",
    )
    unsettled = invoices.where(f"{IS_UNSETTLED} AND invoice_num IS NOT NULL")
    return (
        join_lookup(
            unsettled,
            lump_payments.select("vendor_num").distinct(),
            ["vendor_num"],
            "left_semi",
        )
        .groupBy(*_BILL_KEYS)
        .agg(*aggregations)
        .transform(derive, bill="struct(invoice_num, balance)")
    )


def _allocate(candidates: DataFrame) -> DataFrame:
    """Return the amount ``applied`` to each candidate match, with one row per match and iteration.

    Each iteration tentatively splits a payment's ``amount`` across its bills in invoice number
    order, then caps the total applied to each bill at its ``balance``. Any unapplied amount carries
    over to the next iteration.
    """

    def cap_amount(limit: str, amount: str, running_total: str) -> str:
        return f"CAST(greatest(least({amount}, {limit} - ({running_total} - {amount})), 0) AS {MONEY_TYPE})"

    iteration_results = []
    while True:
        by_payment = SkewAwareGrouping.measure(candidates, "payment_id")
        by_bill = SkewAwareGrouping.measure(candidates, *_BILL_KEYS)
        proposed = (
            OrderedGroups.of(candidates, by_payment, "invoice_num")
            .with_running_sums(claimed="balance")
            .derive(offer=cap_amount("amount", "balance", "claimed"))
            .rows
        )
        accepted = (
            OrderedGroups.of(
                reusable(proposed), by_bill, "strength", "day", "payment_id"
            )
            .with_running_sums(offered="offer")
            .derive(applied=cap_amount("balance", "offer", "offered"))
            .with_group_sums(received="applied")
            .rows
        )
        allocations = materialize(
            by_payment.with_aggregates(reusable(accepted), spent="sum(applied)")
        )
        iteration_results.append(allocations)
        candidates = derive(
            allocations.where("spent < amount AND received < balance"),
            amount=f"CAST(amount - spent AS {MONEY_TYPE})",
            balance=f"CAST(balance - received AS {MONEY_TYPE})",
        ).select(*candidates.columns)
        if candidates.isEmpty():
            return reduce(DataFrame.unionByName, iteration_results)


def _build_match_report(lump_payments: DataFrame, allocations: DataFrame) -> DataFrame:
    applied_totals = reusable(
        SkewAwareGrouping.measure(allocations, *_BILL_KEYS)
        .with_aggregates(allocations, owed="max(balance)", paid="sum(applied)")
        .groupBy("payment_id", "invoice_num", "strength")
        .agg(*aliased_columns(applied="sum(applied)", is_settled="every(paid = owed)"))
    )
    with_payment_totals = (
        SkewAwareGrouping.measure(applied_totals, "payment_id")
        .with_aggregates(
            applied_totals, spent="sum(applied)", all_settled="every(is_settled)"
        )
        .where("applied > 0")
    )
    is_note_match = f"strength IN ({_NOTE_ADDS_UP}, {_NOTE_ONLY})"
    evidence = first_match(
        [
            ("spent IS NULL", "'none'"),
            (
                f"{is_note_match} AND spent = amount AND all_settled",
                "'note_and_amount'",
            ),
            (is_note_match, "'note'"),
            ("spent < amount", "'contested'"),
            (f"strength = {WHERE_PAYING_LEFT_OFF}", "'statement'"),
        ],
        otherwise="'amount'",
    )
    output_columns = aliased_columns(
        payment_amount="amount",
        applied_amount=f"CAST(coalesce(applied, 0) AS {MONEY_TYPE})",
        unexplained_amount=f"CAST(amount - coalesce(spent, 0) AS {MONEY_TYPE})",
        evidence=evidence,
    )
    report = lump_payments.join(with_payment_totals, "payment_id", "left")
    return report.select("payment_id", "invoice_num", *ACCOUNT_KEYS, *output_columns)
