"""Reconcile bank payments with invoices. Duplicate deliveries of a payment are counted once."""

from datetime import date

from pyspark.sql import DataFrame

from duebook.enrichment.rules import IS_UNSETTLED
from duebook.functions.expressions import derive, first_match, literal, aliased_columns
from duebook.functions.money import cast_to_total, total
from duebook.operators.grouping import SkewAwareGrouping, join_lookup
from duebook.operators.ordered import OrderedGroups
from duebook.schema import MONEY_TYPE
from duebook.settings import REPORTING_DATE
from duebook.sources.scratch import reusable

ACCOUNT_KEYS = ("vendor_num", "currency")


def _filter_cleared_payments(payments: DataFrame, snapshot: date) -> DataFrame:
    return payments.where(f"date(paid_at) <= {literal(snapshot)}")


def payment_reconciliation(
    invoices: DataFrame, payments: DataFrame, snapshot: date = REPORTING_DATE
) -> DataFrame:
    """Return invoice numbers whose paid amount differs from the bank total as of the snapshot.

    If an invoice number appears on multiple rows, the maximum paid amount is the ledger value.
    """
    booked = invoices.selectExpr("invoice_num", "coalesce(amount_paid, 0) AS booked")
    cleared = _filter_cleared_payments(payments, snapshot).select(
        "invoice_num", "payment_id", "amount"
    )
    difference = cast_to_total("bank_paid - coalesce(ledger_paid, 0)")
    outcome = first_match(
        [
            ("ledger_paid IS NULL", "'not_in_ledger'"),
            ("bank_paid = ledger_paid", "NULL"),
            ("payment_count = 0", "'not_at_bank'"),
            ("bank_paid > ledger_paid", "'bank_higher'"),
        ],
        otherwise="'bank_lower'",
    )
    aggregations = aliased_columns(
        ledger_paid="max(booked)",
        bank_paid=total("amount"),
        payment_count="count(payment_id)",
    )
    return (
        booked.unionByName(cleared.distinct(), allowMissingColumns=True)
        .where("invoice_num IS NOT NULL")
        .groupBy("invoice_num")
        .agg(*aggregations)
        .transform(derive, difference=difference, outcome=outcome)
        .where("outcome IS NOT NULL")
    )


def double_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return invoices with multiple payments of the same amount, and the recoverable excess.

    The excess is the cleared total, net of refunds, minus the invoice amount, so two equal
    instalments or a refunded duplicate are not flagged. If rows share an invoice number, the billed
    total is the sum of their distinct amounts.
    """
    join_keys = ["invoice_num", "currency"]
    candidate_keys = reusable(
        payments.where("amount > 0 AND invoice_num IS NOT NULL")
        .groupBy(*join_keys, "amount")
        .agg(*aliased_columns(is_repeated="min(payment_id) != max(payment_id)"))
        .where("is_repeated")
        .select(*join_keys)
        .distinct()
    )
    aggregations = aliased_columns(
        payment_count="count_if(amount > 0)",
        bank_paid=total("amount"),
        first_paid_at="min(IF(amount > 0, paid_at, NULL))",
    )
    payment_totals = (
        join_lookup(payments, candidate_keys, join_keys, "left_semi")
        .select("payment_id", *join_keys, "amount", "paid_at")
        .distinct()
        .groupBy(*join_keys)
        .agg(*aggregations)
    )
    billed_totals = (
        join_lookup(invoices, candidate_keys, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(*aliased_columns(billed=cast_to_total("sum(DISTINCT invoice_amount)")))
    )
    compared = derive(
        billed_totals.join(payment_totals, join_keys),
        recoverable=cast_to_total("bank_paid - billed"),
    )
    return compared.where("recoverable > 0")


def apply_unassigned_payments(
    invoices: DataFrame, payments: DataFrame, snapshot: date = REPORTING_DATE
) -> DataFrame:
    """Allocate payments with no invoice number to open invoices, FIFO per vendor and currency.

    Running totals map each payment and each invoice to an interval of cumulative amounts. A payment
    is allocated to the invoices whose intervals overlap its own. Every overlap begins at the start
    of one of the two intervals, so one sorted pass finds them all without a per-vendor cross join.
    Requires parsed dates.
    """
    unassigned_payments = (
        _filter_cleared_payments(payments, snapshot)
        .where("invoice_num IS NULL AND amount > 0")
        .select(*ACCOUNT_KEYS, "payment_id", "paid_at", "amount")
        .distinct()
    )
    open_invoices = (
        invoices.where(f"{IS_UNSETTLED} AND invoice_num IS NOT NULL")
        .groupBy(*ACCOUNT_KEYS, "invoice_num")
        .agg(
            *aliased_columns(
                amount="max(invoice_amount - amount_paid)", due_date="min(due_date)"
            )
        )
    )
    entries = reusable(
        unassigned_payments.unionByName(open_invoices, allowMissingColumns=True).dropna(
            subset=ACCOUNT_KEYS
        )
    )
    current_payment = "IF(is_debt, NULL, struct(payment_id, ends_at))"
    current_debt = "IF(is_debt, struct(invoice_num, ends_at), NULL)"

    # Invoices have a null paid_at and sort after the payments, so each invoice row sees the total
    # paid and can be filtered out if the payments do not cover any of it.
    sort_keys = "paid_at", "payment_id", "due_date", "invoice_num"
    overlaps = (
        OrderedGroups.of(
            entries, SkewAwareGrouping.measure(entries, *ACCOUNT_KEYS), *sort_keys
        )
        .derive(is_debt="payment_id IS NULL")
        .with_running_sums(paid="IF(is_debt, 0, amount)", owed="IF(is_debt, amount, 0)")
        .derive(
            ends_at="IF(is_debt, owed, paid)",
            starts_at="IF(is_debt, owed, paid) - amount",
        )
        .where("starts_at < paid")
        .reordered("starts_at", "is_debt")
        .with_previous(payment=current_payment, debt=current_debt)
        .derive(
            payment=f"coalesce({current_payment}, payment)",
            debt=f"coalesce({current_debt}, debt)",
        )
        .derive(filled_to="least(payment.ends_at, debt.ends_at)")
        .rows.where("payment.ends_at > starts_at AND debt.ends_at > starts_at")
    )
    amount_columns = aliased_columns(
        applied_amount=f"CAST(filled_to - starts_at AS {MONEY_TYPE})",
        balance_after=f"CAST(debt.ends_at - filled_to AS {MONEY_TYPE})",
    )
    return overlaps.select(
        "payment.payment_id", "debt.invoice_num", *ACCOUNT_KEYS, *amount_columns
    )
