"""Tests for drill-downs, controls and cash analyses against small hand-computed examples."""

from datetime import date

import pytest

from duebook.catalog import QUERIES
from tests.awkward_ledger import write_ledger
from tests.builders import DISCOUNTED, PAID, change, make_invoice_rows, payment, values
from tests.comparison import assert_same_rows

OVERDUE = {"due_date": "2025-06-29"}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query as of 30 June, building each row as overrides to an open invoice for 100."""

    def run_query(name, *overrides, **tables):
        ledger_dir = write_ledger(
            tmp_path, {"ap_invoices": make_invoice_rows(*overrides), **tables}
        )
        return values(QUERIES[name](spark, str(ledger_dir)))

    return run_query


def of(vendor_num, *overrides):
    return [{"vendor_num": vendor_num} | override for override in overrides]


def test_vendors_with_equal_spend_share_a_rank(run):
    paid_late = PAID | {"payment_date": "2025-07-21", "po_number": "P"}
    rows = [
        *of(
            "A",
            paid_late,
            {"invoice_amount": 50, "status": "Blocked", "po_number": "P"},
        )
    ]
    rows += [*of("B", OVERDUE | {"invoice_amount": 150}), *of("C", {}), *of(None, {})]
    vendors = [{"vendor_num": "A", "vendor_name": "Acme"}]
    expected = [
        ("A", "Acme", 2, 150, 1, 0, 0, None, 50, "Blocked Invoice"),
        ("B", None, 1, 150, 1, 150, None, None, None, "Overdue Invoice"),
        ("C", None, 1, 100, 3, 0, None, None, None, None),
    ]
    assert_same_rows(run("vendor_scorecard", *rows, ap_vendor_master=vendors), expected)


def test_worklist_returns_top_25_by_urgency_then_amount(run):
    rows = [{"status": "In Review", "invoice_amount": 900}, {"status": "In Review"}]
    rows += [OVERDUE | {"invoice_num": None}, *[OVERDUE | {"invoice_num": "A"}] * 23]
    assert sorted(row[1:] for row in run("exception_worklist", *rows))[-3:] == [
        (None, 23, "A", "Overdue Invoice", "Red", 100),
        (None, 24, None, "Overdue Invoice", "Red", 100),
        (None, 25, "I0", "Invoice In Review", "Amber", 900),
    ]


def test_rollup_depth_distinguishes_subtotals_from_null_groups(run):
    rows = of("A", OVERDUE | {"expense_type": "Rent"}, {"currency": None})
    expected = [
        (3, "C1", None, "Rent", 1, 1, 100, 100),
        (3, "C1", None, None, 1, 1, 0, 0),
        (2, "C1", None, None, 2, 1, 100, 100),
        (1, "C1", None, None, 2, 1, 100, 100),
        (0, None, None, None, 2, 1, 100, 100),
    ]
    assert_same_rows(run("spend_rollup", *rows), expected)


def test_monthly_growth_requires_consecutive_months_and_ytd_resets(run):
    spend = {"2024-01-31": 80, "2024-12-01": 160, "2025-01-01": 100, "never": 5}
    rows = [{"posting_date": day, "invoice_amount": usd} for day, usd in spend.items()]
    rows[0] |= OVERDUE
    assert sorted(run("monthly_kpis_by_company", *rows)) == [
        ("C1", date(2024, 1, 1), 1, 100, 80, 80, None, None),
        ("C1", date(2024, 12, 1), 1, 0, 160, 240, None, None),
        ("C1", date(2025, 1, 1), 1, 0, 100, 100, -37.5, 25),
    ]


def test_concentration_counts_tied_vendors_at_exactly_80_percent(run):
    rows = [{"invoice_amount": amount} for amount in (40, 40, 20, -5)]
    expected = [(None, 3, 100, "V0", 0.4, pytest.approx(0.36), 2)]
    assert run("vendor_concentration_by_expense", *rows) == expected


def test_distinguishes_exact_duplicates_from_reused_invoice_numbers(run):
    rows = (
        of("A", *[{"invoice_num": "N"}] * 2, {"invoice_num": "n"})
        + [{"invoice_num": None}] * 2
    )
    assert_same_rows(
        run("duplicate_invoice_numbers", *rows), [("N", 2, 1), (None, 2, 2)]
    )


def test_column_profile_counts_blank_and_invalid_dates(run):
    rows = [{"payment_date": day} for day in (None, " ", "2025-02-29", "2024-02-29")]
    profile = {
        name: tuple(stats) for name, *stats in run("invoice_column_profile", *rows)
    }
    assert len(profile) == 27
    assert profile["payment_date"] == (1, 3, 1, 10, 2)
    assert profile["po_number"] == (4, 0, 0, None, None)
    assert profile["invoice_amount"] == (0, 1, None, None, None)


def test_flag_audit_reports_one_finding_per_inconsistency(run):
    due_today = {"status": "Overdue", "due_date": "2025-06-30"}
    rows = (
        OVERDUE,
        due_today,
        {"status": "Paid"},
        {"amount_paid": 101, "discount_captured": True},
    )
    assert sorted(run("source_flag_audit", *rows, {"due_date": None})) == [
        ("I0", "Open", "open_but_overdue"),
        ("I1", "Overdue", "marked_overdue_wrongly"),
        ("I2", "Paid", "paid_with_balance"),
        ("I2", "Paid", "paid_without_date"),
        ("I3", "Open", "capture_claimed_wrongly"),
        ("I3", "Open", "overpaid"),
    ]


def test_vendor_audit_reports_only_vendors_with_issues(run):
    rows = (
        of("A", {}, {"vendor_name": "ACME"})
        + of("B", {})
        + of("C", {"vendor_name": None})
    )
    vendors = [
        {"vendor_num": "A"},
        {"vendor_num": "C", "is_active": False},
        {"vendor_num": "D"},
    ]
    valid_invoice = {"vendor_num": "D", "vendor_name": "Own"}
    assert sorted(
        run("vendor_master_audit", *rows, valid_invoice, ap_vendor_master=vendors)
    ) == [
        ("A", None, 2, 2, True, True, False),
        ("B", None, 1, 1, True, False, False),
        ("C", None, 1, 0, False, True, True),
    ]


def test_repeat_invoices_match_on_amount_within_30_day_lookback(run):
    days = "2025-05-01", "2025-05-31", "2025-05-31", "2025-07-01", None
    different_amount = {"posting_date": "2025-05-15", "invoice_amount": 7}
    rows = of("A", *({"posting_date": day} for day in days), different_amount)
    assert sorted(run("repeat_invoices_30_days", *rows)) == [
        ("I1", "A", 100, date(2025, 5, 31), 1, "I0", 30),
        ("I2", "A", 100, date(2025, 5, 31), 2, "I1", 0),
    ]


def test_outliers_exceed_lower_median_by_more_than_ten_deviations(run):
    amounts = 8, 8, 9, 9, 10, 11, 11, 12, 20, 21, 0
    rows = of("A", *({"invoice_amount": amount} for amount in amounts))
    assert run("invoice_amount_outliers", *rows) == [
        ("I9", "A", "USD", 21, 10, 10, 1, 11)
    ]


def test_po_check_allows_full_billing_and_sorts_undated_invoices_last(run):
    order = {
        "po_number": "P",
        "vendor_num": "A",
        "currency": "USD",
        "order_amount": 200,
    }
    overrides = {}, {}, {"posting_date": None}, {"currency": None}, {"vendor_num": "B"}
    rows = of(
        "A", *({"po_number": "\tP"} | row for row in overrides), {"po_number": "p"}
    )
    assert sorted(run("po_billing_check", *rows, ap_purchase_orders=[order])) == [
        ("I0", "P", 100, 200, 200, "matched"),
        ("I1", "P", 100, 200, 200, "matched"),
        ("I2", "P", 100, 200, 300, "over_billed"),
        ("I3", "P", 100, 200, None, "currency_mismatch"),
        ("I4", "P", 100, 200, None, "vendor_mismatch"),
        ("I5", "p", 100, None, None, "unknown_order"),
    ]


def test_reconciliation_includes_payments_through_end_of_snapshot_day(run):
    payments = [
        *[payment(1, 100, "2025-06-30 23:59:59", invoice_num="I0")] * 2,
        payment(2, 100, "2025-07-01", invoice_num="I1"),
        payment(3, 95, invoice_num="I2"),
        payment(4, 5, invoice_num="I3"),
        payment(5, -5, invoice_num="X"),
        payment(6, 5),
    ]
    rows = PAID, PAID, PAID, {"amount_paid": None}
    assert sorted(run("payment_reconciliation", *rows, ap_payments=payments)) == [
        ("I1", 100, 0, 0, -100, "not_at_bank"),
        ("I2", 100, 95, 1, -5, "bank_lower"),
        ("I3", 0, 5, 1, 5, "bank_higher"),
        ("X", None, -5, 1, -5, "not_in_ledger"),
    ]


def test_cash_requirements_use_seven_day_buckets_from_snapshot(run):
    rows = [
        {"due_date": day} for day in ("2025-06-30", "2025-07-07", "2025-07-08", None)
    ]
    expected = [
        ("C1", "USD", 0, 1, 100, 0, 100),
        ("C1", "USD", 1, 2, 100, 100, 200),
        ("C1", "USD", 2, 1, 100, 0, 300),
        ("C1", "USD", None, 1, 100, 0, 400),
    ]
    blocked_invoice = {"due_date": "2025-07-01", "status": "Blocked"}
    assert_same_rows(run("cash_requirements", *rows, blocked_invoice), expected)


def test_discount_is_available_on_its_due_date(run):
    today, expired = (
        DISCOUNTED | {"discount_due_date": f"2025-06-{day}"} for day in (30, 29)
    )
    rows = (
        today | {"currency": None},
        today | {"status": "Blocked"},
        today,
        expired,
        today | PAID,
    )
    assert run("discount_opportunities", *rows) == [
        ("I1", "Acme", date(2025, 6, 30), 0, 2, 100, True),
        ("I2", "Acme", date(2025, 6, 30), 0, 2, 100, False),
        ("I0", "Acme", date(2025, 6, 30), 0, None, None, False),
    ]


def test_censored_invoices_stay_at_risk_through_last_observed_day(run):
    days = "2025-06-01", "2025-06-30", "2025-06-30", "2025-07-01", None
    curve = run(
        "time_to_pay_curve", {}, *(PAID | {"payment_date": day} for day in days)
    )
    assert_same_rows(curve, [(None, 0, 5, 1, 0.8), (None, 10, 4, 2, 0.4)])


def test_aging_migration_uses_latest_change_before_september(run):
    feed = [
        change(1, "I0", "2025-08-31 23:59", "D"),
        change(2, "I0", "2025-08-31 23:59", **PAID),
        change(3, "I1", "2025-09-01", "D"),
        change(4, "I3", "2025-07-01", "D"),
    ]
    rows = {}, {}, {"currency": None}, OVERDUE
    assert sorted(run("aging_migration", *rows, ap_invoice_updates=feed)) == [
        ("0-30 Days", "Deleted", 1, 100, 100),
        ("Current", "31-60 Days", 2, 100, 66.7),
        ("Current", "Settled", 1, 100, 33.3),
    ]
