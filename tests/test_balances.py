"""Tests for balances, cash requirements and FX gains and losses against hand-computed values."""

from datetime import date

import pytest

from duebook import enrich_rows, schema
from duebook.treasury import balances, cash, exchange
from tests.builders import PAID, create_df, invoices, values


@pytest.fixture
def euro_rates(spark):
    quotes = {
        "2025-06-02": "1.10",
        "2025-06-20": None,
        "2025-06-24": "1.20",
        "2025-07-01": "1.05",
    }
    return create_df(
        spark, schema.MARKET_RATE_SCHEMA, [("EUR", *quote) for quote in quotes.items()]
    )


def test_credits_offset_payables_in_same_currency(spark):
    rows = [
        {"invoice_amount": -80},
        {"amount_paid": 150},
        {},
        {"currency": "EUR"},
        {"invoice_amount": -500, "status": "Voided"},
        {"invoice_amount": -500, "amount_paid": -500},
    ]
    df = invoices(spark, *[{"vendor_num": "V"} | row for row in rows])
    assert values(balances.vendor_credit_balances(df)) == [
        ("C1", "V", "USD", 80, 50, 100, 100, 30)
    ]


def test_credit_balances_ignore_duplicates_and_stale_versions(spark):
    credit_note = {"invoice_num": "CN", "invoice_amount": -80}
    rows = [credit_note, credit_note, {"invoice_num": "A"}, PAID | {"invoice_num": "A"}]
    df = invoices(spark, *[{"vendor_num": "V"} | row for row in rows])
    assert values(balances.vendor_credit_balances(df)) == [
        ("C1", "V", "USD", 80, 0, 0, 0, 80)
    ]


def test_duplicate_invoice_counts_once_against_purchase_order(spark):
    invoice = {"invoice_num": "A", "vendor_num": "V", "po_number": " P1"}
    fully_billed = {"vendor_num": "V", "po_number": "P2"}
    df = invoices(spark, invoice, invoice, invoice | {"currency": "EUR"}, fully_billed)
    order = {"vendor_num": "V", "currency": "USD", "order_date": "2025-01-01"}
    amounts = {"P1": 150, "P2": 100, "P3": 7, "P4": None}
    orders = [
        order | {"po_number": number, "order_amount": amounts[number]}
        for number in amounts
    ]
    commitments = cash.open_order_commitments(
        df, create_df(spark, schema.PURCHASE_ORDER_SCHEMA, orders)
    )
    assert values(commitments) == [(None, "USD", 2, 1, 1, 57, date(2025, 1, 1))]


def test_accruals_start_at_end_of_invoice_month(spark):
    def make_invoice(invoiced_on, posted_on, **overrides):
        return {
            "invoice_date": invoiced_on,
            "posting_date": posted_on,
            "company_code": None,
        } | overrides

    rows = [
        make_invoice("2023-12-31", "2024-01-01"),
        make_invoice("2023-11-02", "2024-01-31"),
        make_invoice("2023-12-01", "2023-12-31"),
        make_invoice("2023-12-01", "2024-01-02", status="Voided"),
        make_invoice("2025-06-30", "2025-08-01"),
    ]
    assert sorted(
        values(balances.month_end_accruals(enrich_rows(invoices(spark, *rows))))
    ) == [
        (None, date(2023, 11, 30), 1, 100, 62),
        (None, date(2023, 12, 31), 2, 200, 16),
        (None, date(2025, 6, 30), 1, 100, 32),
    ]


def test_month_end_balances_exclude_later_payments_and_roll_forward(spark):
    april = {
        "posting_date": "2025-04-30",
        "due_date": "2025-04-30",
        "company_code": None,
    }
    paid_in_june = april | PAID | {"payment_date": "2025-06-01"}
    paid_in_may = april | PAID | {"payment_date": "2025-05-31"}
    df = enrich_rows(
        invoices(spark, paid_in_june, paid_in_may, april | {"amount_paid": 40})
    )
    assert sorted(values(balances.month_end_aging_history(df))) == [
        (date(2025, 4, 30), "Current", 3, 260),
        (date(2025, 5, 31), "31-60 Days", 2, 160),
        (date(2025, 6, 30), "61-90 Days", 1, 60),
    ]
    assert sorted(values(balances.payables_rollforward(df, months=3))) == [
        (None, date(2025, 4, 1), 0, 300, 40, 260, 26),
        (None, date(2025, 5, 1), 260, 0, 100, 160, None),
        (None, date(2025, 6, 1), 160, 0, 100, 60, None),
    ]


def test_market_rate_uses_latest_quote_as_of_date(spark, euro_rates):
    expected = {
        "2025-06-01": None,
        "2025-06-02": 1.1,
        "2025-06-23": 1.1,
        "9999-12-31": 1.05,
    }
    rows = [("EUR", day) for day in (None, *expected)]
    df = create_df(spark, {"currency": "string", "day": "date"}, rows)
    result = exchange.with_market_rate(df, euro_rates, day="day", name="rate")
    assert values(result.orderBy("day"), "rate") == [None, *expected.values()]


def test_currency_appreciation_causes_realised_and_unrealised_fx_losses(
    spark, euro_rates
):
    paid = PAID | {"currency": "EUR", "payment_date": "2025-06-25"}
    missing_rate = paid | {"posting_date": "2025-05-01"}
    df = enrich_rows(
        invoices(spark, paid, missing_rate, {"currency": "EUR", "invoice_amount": 50})
    )
    assert values(exchange.realised_fx_results(df, euro_rates)) == [
        ("C1", "EUR", date(2025, 6, 1), 2, 1, 110, 120, 10)
    ]
    assert values(exchange.fx_revaluation(df, euro_rates)) == [
        ("C1", "EUR", 1, 0, 55, 60, 5)
    ]
