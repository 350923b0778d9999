"""Tests for policy checks and fraud screens against hand-calculated results."""

import math
from datetime import date
from itertools import combinations

import pytest

from duebook import enrich_rows, schema
from duebook.controls import fraud_screens, policy, vendor_records
from tests.builders import create_df, invoices, values
from tests.comparison import assert_same_rows


def make_vendor_invoices(spark, *overrides):
    """Build one enriched invoice per override dict, with the vendor defaulting to V."""
    return enrich_rows(
        invoices(spark, *[{"vendor_num": "V"} | row for row in overrides])
    )


def test_split_invoices_flags_invoices_that_reach_limit_only_in_total(spark):
    invoices_df = make_vendor_invoices(
        spark,
        {"invoice_amount": "9999.99"},
        {"invoice_amount": "0.01"},
        {"invoice_amount": 10_000},
        {"invoice_amount": 9000, "status": "Voided"},
        {"invoice_amount": 9000, "invoice_date": "2025-06-19"},
        *[{"vendor_num": "W", "invoice_num": "copied", "invoice_amount": 6000}] * 2,
    )
    assert values(policy.split_invoices(invoices_df)) == [
        ("V", "C1", date(2025, 6, 18), 2, 10_000, 9999.99, "I0", "I1")
    ]


def test_purchase_order_on_invoice_date_is_not_after_the_fact(spark):
    order_dates = {"same day": "2025-06-18", "later": "2025-06-21", "undated": None}
    orders = [
        {"po_number": number, "order_date": day} for number, day in order_dates.items()
    ]
    po_numbers = ["same day", " later\t", "undated", "unknown", None]
    invoices_df = make_vendor_invoices(
        spark, *[{"po_number": number} for number in po_numbers]
    )
    result_df = policy.after_the_fact_orders(
        invoices_df, create_df(spark, schema.PURCHASE_ORDER_SCHEMA, orders)
    )
    assert values(result_df) == [("C1", None, 2, 1, 50, 100, 3)]


def test_shortened_terms_are_measured_against_vendor_master(spark):
    vendor_rows = [
        {"vendor_num": "V", "payment_terms": "2/10 NET 30"},
        {"vendor_num": "W", "payment_terms": "On receipt"},
    ]
    due_dates = ["2025-07-20", "2025-07-10", "2025-07-15", "2025-09-01", "junk"]
    invoices_df = make_vendor_invoices(
        spark, *[{"due_date": day} for day in due_dates], {"vendor_num": "W"}
    )
    result_df = policy.shortened_payment_terms(
        invoices_df, create_df(spark, schema.VENDOR_SCHEMA, vendor_rows)
    )
    assert values(result_df) == [("V", 30, 4, 2, 7.5, 1500)]


def test_first_digit_deviations_distinguish_fabricated_from_benford_amounts(spark):
    benford_amounts = [("natural", f"{10 ** (1 + n / 100):.2f}") for n in range(300)]
    recurring_amounts = [("natural", "777.00")] * 100
    fabricated_amounts = [("invented", 9000 + n) for n in range(50)]
    small_sample = [("few", amount) for amount in (*range(10, 59), "9.99", -20, None)]
    rows = [
        {"vendor_num": vendor, "invoice_amount": amount}
        for vendor, amount in benford_amounts
        + recurring_amounts
        + fabricated_amounts
        + small_sample
    ]
    fabricated_row, benford_row = sorted(
        fraud_screens.first_digit_deviations(
            make_vendor_invoices(spark, *rows)
        ).collect()
    )
    excess_share = 1 - math.log10(10 / 9)
    assert tuple(fabricated_row) == pytest.approx(
        ("invented", 50, 2 * excess_share / 9, 9, excess_share)
    )
    assert benford_row.amount_count == 301
    assert benford_row.mean_deviation < 0.006


def test_vendor_is_dormant_only_after_more_than_180_days(spark):
    posting_dates = ["2024-01-01", "2024-06-29", "2024-12-27", "2024-12-27", "junk"]
    voided = {"posting_date": "2024-09-01", "status": "Voided"}
    invoices_df = make_vendor_invoices(
        spark, *[{"posting_date": day} for day in posting_dates], voided
    )
    assert values(fraud_screens.reactivated_vendors(invoices_df)) == [
        ("V", date(2024, 12, 27), 2, 200, 181)
    ]


def test_similar_vendor_names_returns_each_pair_once_across_batches(spark, monkeypatch):
    monkeypatch.setattr(vendor_records, "_NAMESAKES_PER_BATCH", 3)
    names = {
        f"V{n:02d}": "Acme Tools" if n % 3 else "ACME tools Ltd" for n in range(30)
    }
    vendors_df = create_df(
        spark,
        schema.select_fields(schema.VENDOR_SCHEMA, "vendor_num", "vendor_name"),
        names.items(),
    )
    expected = [
        (a, b, 1.0 if names[a] == names[b] else 0.7) for a, b in combinations(names, 2)
    ]
    assert_same_rows(
        vendor_records.similar_vendor_names(vendors_df).collect(), expected
    )
