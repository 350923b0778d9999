"""Balances over time and per vendor. Each function takes invoices with parsed dates."""

from datetime import date

from pyspark.sql import DataFrame

from duebook.enrichment.rules import HAS_BALANCE, NOT_VOIDED, aging_bucket
from duebook.functions.dates import month_index, month_start
from duebook.functions.expressions import (
    derive,
    null_safe_flag,
    literal,
    aliased_columns,
)
from duebook.functions.money import cast_to_total, total
from duebook.functions.ratios import ratio
from duebook.schema import MONEY_TOTAL_TYPE
from duebook.settings import REPORTING_DATE
from duebook.treasury.documents import deduplicate_billing_documents

HISTORY_MONTHS = 18


def _months_before(snapshot: date, day: str) -> str:
    return f"({month_index(literal(snapshot))} - {month_index(day)})"


def _explode_month_ends(month_ranges: DataFrame, snapshot: date) -> DataFrame:
    """Explode to one row per ``month_end``, ``oldest`` to ``newest`` months before the snapshot."""
    months_ago = "explode(IF(newest <= oldest, sequence(newest, oldest), NULL))"
    month_end = f"last_day(add_months({literal(snapshot)}, -months_ago))"
    return derive(derive(month_ranges, months_ago=months_ago), month_end=month_end)


def month_end_aging_history(
    enriched: DataFrame, snapshot: date = REPORTING_DATE, months: int = HISTORY_MONTHS
) -> DataFrame:
    """Return the aging of unpaid balances as of each month end, up to the snapshot month.

    Unlike enrichment, this is a point-in-time calculation: postings and payments after each month
    end are excluded. An invoice is exploded only over the months in which it could have been open.
    """
    closed_months_ago = (
        f"IF({HAS_BALANCE}, -1, {_months_before(snapshot, 'payment_date')})"
    )
    month_ranges = derive(
        enriched.where(f"{NOT_VOIDED} AND posting_date IS NOT NULL"),
        oldest=f"least({_months_before(snapshot, 'posting_date')}, {months - 1})",
        newest=f"IF({closed_months_ago} < 0, 0, {closed_months_ago} + 1)",
    )
    is_paid_later = null_safe_flag("payment_date > month_end")
    balance = f"invoice_amount_usd - IF({is_paid_later}, 0, amount_paid_usd)"
    return (
        _explode_month_ends(month_ranges, snapshot)
        .where(f"invoice_amount > IF({is_paid_later}, 0, amount_paid)")
        .groupBy(
            "month_end",
            *aliased_columns(
                aging_bucket=aging_bucket("datediff(month_end, due_date)")
            ),
        )
        .agg(
            *aliased_columns(
                invoice_count="count(*)",
                balance_usd=f"CAST(sum({balance}) AS {MONEY_TOTAL_TYPE})",
            )
        )
    )


def payables_rollforward(
    enriched: DataFrame, snapshot: date = REPORTING_DATE, months: int = HISTORY_MONTHS
) -> DataFrame:
    """Return each company's monthly payables roll-forward, including months with no activity.

    A paid amount without a payment date is treated as paid on the posting date. ``days_payable`` is
    the closing balance divided by that month's average daily invoiced amount.
    """
    posting_values = "posting_date, invoice_amount_usd, NULL"
    payment_values = "coalesce(payment_date, posting_date), NULL, amount_paid_usd"
    movements = enriched.where(f"{NOT_VOIDED} AND posting_date IS NOT NULL").selectExpr(
        "company_code",
        f"stack(2, {posting_values}, {payment_values}) AS (day, invoiced, paid)",
    )
    monthly_aggregations = aliased_columns(
        invoiced=total("invoiced"), paid=total("paid")
    )
    monthly_totals = movements.groupBy(
        "company_code", *aliased_columns(months_ago=_months_before(snapshot, "day"))
    ).agg(*monthly_aggregations)

    # Pair every active month with every reporting month. This is cheap because both sets are small.
    balance_aggregations = aliased_columns(
        opening_usd=total("invoiced - paid", where="months_ago > reported"),
        invoiced_usd=total("invoiced", where="months_ago = reported"),
        paid_usd=total("paid", where="months_ago = reported"),
        closing_usd=total("invoiced - paid", where="months_ago >= reported"),
    )
    reporting_month = f"add_months({month_start(literal(snapshot))}, -reported)"
    days_payable = (
        "double(closing_usd) / double(invoiced_usd) * day(last_day(month_start))"
    )
    return (
        derive(monthly_totals, reported=f"explode(sequence(0, {months - 1}))")
        .groupBy("company_code", *aliased_columns(month_start=reporting_month))
        .agg(*balance_aggregations)
        .transform(derive, days_payable=f"IF(invoiced_usd > 0, {days_payable}, NULL)")
    )


def month_end_accruals(
    enriched: DataFrame, snapshot: date = REPORTING_DATE
) -> DataFrame:
    """Return billed but unposted amounts per company and month end, up to the snapshot month.

    These liabilities should have been accrued at close, so they show how much the cut-off
    understated payables. Invoices that were unposted over the same range of month ends are
    pre-aggregated before the range is exploded.
    """
    range_columns = aliased_columns(
        oldest=_months_before(snapshot, "invoice_date"),
        newest=f"greatest({_months_before(snapshot, 'posting_date')} + 1, 0)",
    )
    partial_aggregations = aliased_columns(
        invoices="count(*)",
        usd="sum(invoice_amount_usd)",
        days="sum(unix_date(posting_date))",
    )
    late_postings = enriched.where(f"{NOT_VOIDED} AND invoice_date < posting_date")
    month_ranges = late_postings.groupBy("company_code", *range_columns).agg(
        *partial_aggregations
    )
    aggregations = aliased_columns(
        invoice_count="sum(invoices)",
        unposted_usd=total("usd"),
        avg_days_until_posted=ratio(
            "sum(days - invoices * unix_date(month_end))", "sum(invoices)"
        ),
    )
    return (
        _explode_month_ends(month_ranges, snapshot)
        .groupBy("company_code", "month_end")
        .agg(*aggregations)
    )


def vendor_credit_balances(invoices: DataFrame) -> DataFrame:
    """Return the amounts vendors owe each company from unused credit notes and overpayments.

    Credit can be offset in the next payment run, up to the unsettled balance in the same currency.
    The remainder must be claimed back and is reported as ``refund_due``. Duplicates and stale
    versions of a document are excluded.
    """
    excess_paid = "amount_paid - invoice_amount"
    aggregations = aliased_columns(
        credit_notes=total(
            excess_paid, where=f"{excess_paid} > 0 AND invoice_amount < 0"
        ),
        overpayments=total(
            excess_paid, where=f"{excess_paid} > 0 AND invoice_amount >= 0"
        ),
        open_debts=total("invoice_amount - amount_paid", where=HAS_BALANCE),
    )
    return (
        deduplicate_billing_documents(invoices)
        .where(f"vendor_num IS NOT NULL AND {excess_paid} != 0")
        .groupBy("company_code", "vendor_num", "currency")
        .agg(*aggregations)
        .where("credit_notes + overpayments > 0")
        .transform(
            derive,
            offset_amount=cast_to_total(
                "least(credit_notes + overpayments, open_debts)"
            ),
            refund_due=cast_to_total(
                "greatest(credit_notes + overpayments - open_debts, 0)"
            ),
        )
    )
