"""Tests for business reports and dashboard views with hand-computed results on a small ledger."""

from datetime import date

import pytest

from duebook.reports import dashboard, questions
from duebook.sources.scratch import materialize
from tests.builders import DISCOUNTED, PAID, enriched, values
from tests.comparison import assert_same_rows

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


def paid_invoice(name, paid_on, expense_type, **difference):
    """Return overrides for a paid invoice posted on 1 May and due on 31 May."""
    dates = {
        "posting_date": "2025-05-01",
        "due_date": "2025-05-31",
        "payment_date": paid_on,
    }
    return (
        PAID | dates | {"vendor_name": name, "expense_type": expense_type} | difference
    )


def unpaid_invoice(name, due_on, cost_center, **difference):
    return {
        "vendor_name": name,
        "due_date": due_on,
        "cost_center": cost_center,
    } | difference


def make_invoice_overrides(status, posted_on, **difference):
    return {
        "vendor_name": "Held",
        "status": status,
        "posting_date": posted_on,
    } | difference


@pytest.fixture(scope="module")
def ledger(spark):
    """Return an enriched ledger as of 30 June in which every invoice is for 100 USD."""
    discount_due_11_may = DISCOUNTED | {"discount_due_date": "2025-05-11"}
    discount_due_today = DISCOUNTED | {"discount_due_date": "2025-06-30"}
    rows = [
        paid_invoice("A", "2025-05-11", "Rent", **discount_due_11_may),
        paid_invoice("A", "2025-06-20", "Rent", **discount_due_11_may),
        paid_invoice(None, "2025-05-31", None, **discount_due_11_may),
        paid_invoice(None, "2025-06-01", "Fuel"),
        paid_invoice("B", None, "Fuel"),
        unpaid_invoice("B", "2025-06-30", "K1", **discount_due_today),
        unpaid_invoice("A", "2025-05-31", "K1"),
        unpaid_invoice(
            "A", "2025-05-30", "K1", amount_paid=50, status="Partially Paid"
        ),
        unpaid_invoice(None, "2025-04-01", None, amount_paid=50, status=None),
        unpaid_invoice(None, "2025-03-31", None),
        unpaid_invoice("A", "2025-03-31", "K2", status="Voided"),
        make_invoice_overrides("Blocked", "2025-05-30", po_number="P1"),
        make_invoice_overrides("Blocked", "2025-05-31"),
        make_invoice_overrides("Blocked", "2025-05-31"),
        make_invoice_overrides("Blocked", None),
        make_invoice_overrides("In Review", "2025-06-15", po_number=" "),
    ]
    return materialize(enriched(spark, *rows))


def test_payment_on_due_date_is_not_late_and_ties_sort_nulls_last(ledger):
    assert values(questions.late_payment_frequency(ledger)) == [
        ("A", 2, 1, 50, 30),
        (None, 2, 1, 50, 30.5),
    ]


def test_days_to_pay_excludes_null_payment_dates(ledger):
    assert values(questions.days_to_pay_by_expense(ledger)) == [
        ("Rent", 2, 30, 10, 50),
        (None, 1, 30, 30, 30),
        ("Fuel", 1, 31, 31, 31),
    ]


def test_overdue_excludes_invoices_due_today_or_voided(ledger):
    assert values(questions.overdue_by_cost_center(ledger)) == [
        ("K1", 2, 150, 30.5, 31),
        (None, 2, 150, 90.5, 91),
    ]


def test_discount_due_date_is_inclusive(ledger):
    assert values(questions.missed_discount_by_vendor(ledger)) == [
        ("A", 2, 1, 1, 2, 2),
        (None, 1, 0, 1, 0, 2),
        ("B", 1, 0, 0, 0, 0),
    ]


def test_blocked_invoices_break_ties_by_number_and_sort_null_dates_last(ledger):
    blocked = questions.longest_blocked_invoices(ledger)
    assert values(blocked, "invoice_num", "amount_usd", "days_blocked", "urgency") == [
        ("I11", 100, 31, "Red"),
        ("I12", 100, 30, "Red"),
        ("I13", 100, 30, "Red"),
        ("I14", 100, None, "Red"),
    ]


def test_exceptions_rank_by_urgency_then_exposure_then_name(ledger):
    assert values(questions.exception_summary(ledger)) == [
        ("Blocked Invoice", "Red", 3, 300, 30),
        ("Overdue Invoice", "Red", 4, 300, 10),
        ("Blocked Over 30 Days", "Red", 1, 100, 31),
        ("Invoice In Review", "Amber", 1, 100, 15),
        ("Missed Discount", "Amber", 2, 0, None),
        ("Voided Invoice", "Yellow", 1, 100, None),
        ("Late Payment", "Yellow", 1, 0, None),
    ]


def test_monthly_volume_sorts_null_month_last(ledger):
    assert values(dashboard.monthly_invoice_volume(ledger)) == [
        (MAY, "May 2025", 8, 800),
        (JUNE, "Jun 2025", 7, 700),
        (None, None, 1, 100),
    ]


def test_vendor_activity_includes_all_statuses(ledger):
    expected = [
        ("A", 5, 500, 250, 250, 4),
        ("B", 2, 200, 100, 100, 0),
        ("Held", 5, 500, 0, 500, 5),
        (None, 4, 400, 250, 150, 4),
    ]
    assert_same_rows(values(dashboard.vendor_activity(ledger)), expected)


def test_aging_buckets_end_on_days_30_60_and_90(ledger):
    assert values(dashboard.aging_summary(ledger)) == [
        ("Current", 6, 600),
        ("0-30 Days", 1, 100),
        ("31-60 Days", 1, 50),
        ("61-90 Days", 1, 50),
        ("90+ Days", 1, 100),
    ]
    expected = [("A", 100, 50, 0, 0, 150), (None, 0, 0, 50, 100, 150)]
    assert_same_rows(values(dashboard.overdue_exposure(ledger)), expected)


def test_null_status_is_grouped_separately(ledger):
    expected = [
        ("Paid", 5, 500, 0),
        ("Open", 3, 300, 300),
        ("Partially Paid", 1, 100, 50),
        ("Voided", 1, 100, 100),
        ("Blocked", 4, 400, 400),
        ("In Review", 1, 100, 100),
        (None, 1, 100, 50),
    ]
    assert_same_rows(values(dashboard.payment_status_summary(ledger)), expected)


def test_null_payment_date_counts_as_on_time(ledger):
    assert values(dashboard.on_time_performance(ledger)) == [(MAY, 5, 3, 2, 60, 30.3)]


def test_held_invoice_is_stalled_only_above_age_threshold(ledger):
    expected = [("Blocked", 4, 1, 1, 400, 31), ("In Review", 1, 0, 0, 100, 15)]
    assert_same_rows(values(dashboard.review_blocked_monitor(ledger)), expected)
