"""Row-level enrichment rules, which require no shuffle and support streaming DataFrames.

Statuses and currency codes are matched exactly. Flags are never null: a null condition is false.
"""

from pyspark.sql import DataFrame

from duebook.functions.dates import month_label, month_name, parse_date
from duebook.functions.expressions import (
    derive,
    first_match,
    null_safe_flag,
    literal,
    is_in,
)
from duebook.functions.money import balance, reporting_rate, to_usd
from duebook.functions.text import has_content
from duebook.schema import DATE_COLUMNS
from duebook.settings import DEFAULT_SETTINGS, Settings

# Statuses of invoices that have not been paid in full.
UNPAID_STATUSES = (
    "Open",
    "Overdue",
    "Blocked",
    "In Review",
    "Voided",
    "Partially Paid",
)

# Payment hold statuses, mapped to the number of days after which an invoice counts as stalled.
HOLD_LIMIT_DAYS = {"Blocked": 30, "In Review": 15}

# Aging buckets in ascending order. Each overdue bucket maps to its minimum days past due.
CURRENT_BUCKET = "Current"
OVERDUE_BUCKETS = {"0-30 Days": 1, "31-60 Days": 31, "61-90 Days": 61, "90+ Days": 91}

# Payment terms that qualify for an early-payment discount.
DISCOUNT_TERMS = "2/10"

IS_PAID = "status = 'Paid'"
IS_HELD = null_safe_flag(is_in("status", HOLD_LIMIT_DAYS))
NOT_VOIDED = "status IS DISTINCT FROM 'Voided'"
HAS_BALANCE = "invoice_amount > amount_paid"
IS_UNSETTLED = f"({HAS_BALANCE} AND {NOT_VOIDED})"
OFFERS_DISCOUNT = (
    f"contains(discount_terms, {literal(DISCOUNT_TERMS)}) AND discount_amount > 0"
)


def aging_bucket(days_past_due: str) -> str:
    """Map days past due to an aging bucket. Zero, negative and null values are current."""
    cases = [
        (f"{days_past_due} >= {min_days}", literal(bucket))
        for bucket, min_days in reversed(OVERDUE_BUCKETS.items())
    ]
    return first_match(cases, otherwise=literal(CURRENT_BUCKET))


def parse_dates(
    invoices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert any date columns present to the date type. Invalid values become null."""
    date_exprs = {
        name: (
            parse_date(name, settings.date_format)
            if sql_type == "string"
            else f"date({name})"
        )
        for name, sql_type in invoices.dtypes
        if name in DATE_COLUMNS and sql_type != "date"
    }
    return derive(invoices, **date_exprs)


def add_posting_calendar(invoices: DataFrame) -> DataFrame:
    """Add the posting month number, name and label. Requires parsed dates."""
    return derive(
        invoices,
        posting_month_num="month(posting_date)",
        posting_month_name=month_name("posting_date"),
        posting_month_label=month_label("posting_date"),
    )


def convert_to_usd(
    invoices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the rate and both amounts in dollars. A currency without a rate is converted at 1."""
    rate = reporting_rate("currency", settings.rates)
    return derive(
        invoices,
        fx_rate_used=rate,
        invoice_amount_usd=to_usd("invoice_amount", rate),
        amount_paid_usd=to_usd("amount_paid", rate),
    )


def add_payment_timing(invoices: DataFrame) -> DataFrame:
    """Add the days from posting to payment and the late payment flag. Requires parsed dates.

    ``days_to_pay`` is nulled only for known unpaid statuses, not for unknown or null statuses.
    """
    is_unpaid = is_in("status", UNPAID_STATUSES)
    return derive(
        invoices,
        days_to_pay=f"IF({is_unpaid}, NULL, datediff(payment_date, posting_date))",
        late_payment_flag=null_safe_flag(f"{IS_PAID} AND payment_date > due_date"),
    )


def age_balances(
    invoices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the balance and aging as of the snapshot date. Requires parsed dates and USD amounts.

    ``is_overdue`` is derived from the amounts and due date, not from the Overdue status.
    """
    snapshot = literal(settings.snapshot)
    is_overdue = f"{IS_UNSETTLED} AND due_date < {snapshot}"
    days_past_due = f"IF({is_overdue}, datediff({snapshot}, due_date), NULL)"
    aged = derive(
        invoices,
        outstanding_amount=balance("invoice_amount", "amount_paid"),
        outstanding_amount_usd=balance("invoice_amount_usd", "amount_paid_usd"),
        is_overdue=null_safe_flag(is_overdue),
        days_past_due=days_past_due,
        days_open_as_of_snapshot=f"IF({IS_UNSETTLED}, datediff({snapshot}, posting_date), NULL)",
    )
    return derive(aged, aging_bucket=aging_bucket("days_past_due"))


def assess_discounts(
    invoices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag discounts as eligible, captured or missed. Requires parsed dates and ``fx_rate_used``.

    A discount can be both captured and missed: an invoice paid on time, net of the discount, still
    has a balance after the deadline. An unpaid invoice whose deadline has not passed is neither.
    """
    is_eligible = f"{OFFERS_DISCOUNT} AND discount_due_date IS NOT NULL"
    is_paid_late = f"{IS_PAID} AND payment_date > discount_due_date"
    is_expired = f"{HAS_BALANCE} AND discount_due_date < {literal(settings.snapshot)}"
    flagged = derive(
        invoices,
        is_discount_eligible=null_safe_flag(is_eligible),
        discount_captured_calc=null_safe_flag(
            f"{is_eligible} AND {IS_PAID} AND payment_date <= discount_due_date"
        ),
        discount_missed_calc=null_safe_flag(
            f"{is_eligible} AND ({is_paid_late} OR {is_expired})"
        ),
    )
    discount_usd = to_usd("discount_amount", "fx_rate_used")
    return derive(
        flagged,
        missed_discount_flag="discount_missed_calc",
        captured_discount_value=f"IF(discount_captured_calc, {discount_usd}, 0)",
        missed_discount_value=f"IF(discount_missed_calc, {discount_usd}, 0)",
    )


def add_order_match(invoices: DataFrame) -> DataFrame:
    """Flag whether each invoice references a purchase order and, if so, whether it is on hold."""
    has_po_number = null_safe_flag(has_content("po_number"))
    return derive(
        invoices,
        is_po_based=has_po_number,
        has_po_exception=f"{has_po_number} AND {IS_HELD}",
        first_pass_match=f"{has_po_number} AND NOT {IS_HELD}",
    )


def flag_stalled(
    invoices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag invoices past their hold limit, aged from posting as exports have no hold start date."""

    def is_stalled(status: str) -> str:
        age_days = f"datediff({literal(settings.snapshot)}, posting_date)"
        return null_safe_flag(
            f"status = {literal(status)} AND {age_days} > {HOLD_LIMIT_DAYS[status]}"
        )

    return derive(
        invoices,
        blocked_over_30_days=is_stalled("Blocked"),
        in_review_over_15_days=is_stalled("In Review"),
    )
