"""Boundary tests for enrichment rules, with results hand-calculated for snapshot 2025-06-30."""

import random
from datetime import date

import numpy as np
import pytest

from duebook import Settings, enrich_invoices, enrich_rows
from duebook.enrichment.enrich import recompute_derived_columns
from duebook.schema import DERIVED_SCHEMA, ENRICHED_INVOICE_SCHEMA, REQUIRED_COLUMNS
from tests.builders import DISCOUNTED, PAID, enriched, invoices, values
from tests.comparison import assert_same_rows


def assert_enriched_columns(spark, columns, *cases):
    """Check the columns for each case: (overrides to a default open invoice, expected values)."""
    enriched_df = enriched(spark, *[overrides for overrides, _ in cases])
    actual = {
        invoice_num: rest
        for invoice_num, *rest in values(enriched_df, "invoice_num", *columns.split())
    }
    for n, (overrides, expected) in enumerate(cases):
        assert actual[f"I{n}"] == expected, overrides


def test_appends_derived_columns_in_order_and_preserves_extra_columns(spark):
    assert enriched(spark, {}).dtypes == list(ENRICHED_INVOICE_SCHEMA.items())
    minimal_df = invoices(spark, {}).selectExpr(
        "'x' AS `note.v 2`", *reversed(REQUIRED_COLUMNS)
    )
    result_df = enrich_invoices(minimal_df)
    assert result_df.columns == [*minimal_df.columns, *DERIVED_SCHEMA]
    assert result_df.first()["note.v 2"] == "x"


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(ValueError, match="due_date, currency$"):
        enrich_invoices(invoices(spark, {}).drop("currency", "due_date"))


def test_flags_are_false_for_all_null_invoice(spark):
    row = enriched(spark, dict.fromkeys(ENRICHED_INVOICE_SCHEMA)).first()
    assert {
        row[name] for name, sql_type in DERIVED_SCHEMA.items() if sql_type == "boolean"
    } == {False}


def test_parses_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        None,
        "",
        "junk",
        "2025-02-29",
        "2025-6-1",
        "2025-06-01 ",
        "2025-06-01\n",
    ]
    invalid_dates += [
        "2025-06-01T00:00",
        "06/01/2025",
        "0000-01-01",
        "+2025-06-01",
        "２０２５-06-01",
    ]
    assert_enriched_columns(
        spark,
        "posting_date posting_month_num posting_month_name posting_month_label",
        ({"posting_date": "2024-02-29"}, [date(2024, 2, 29), 2, "Feb", "Feb 2024"]),
        ({"posting_date": "0001-12-31"}, [date(1, 12, 31), 12, "Dec", "Dec 0001"]),
        *[({"posting_date": text}, [None] * 4) for text in invalid_dates],
    )


def test_currency_conversion(spark):
    assert_enriched_columns(
        spark,
        "fx_rate_used invoice_amount_usd",
        ({"currency": "EUR", "invoice_amount": 50}, [1.0721, 53.60]),
        ({"currency": "MXN", "invoice_amount": 37.50}, [0.0572, 2.14]),
        ({"currency": "MXN", "invoice_amount": -437.50}, [0.0572, -25.02]),
        ({"currency": "GBP"}, [1.0, 100]),
        ({"currency": "eur"}, [1.0, 100]),
        ({"currency": None}, [None, None]),
        ({"invoice_amount": None}, [1.0, None]),
    )


def test_conversion_rounds_like_floating_point_arithmetic(spark):
    amounts = np.arange(0, 20_000, 12.5)
    invoices_df = invoices(
        spark, *[{"currency": "MXN", "invoice_amount": a} for a in amounts]
    )
    assert values(enrich_rows(invoices_df), "invoice_amount_usd") == list(
        (amounts * 0.0572).round(2)
    )


def test_payment_timing(spark):
    paid = PAID | {"due_date": "2025-06-25"}
    assert_enriched_columns(
        spark,
        "days_to_pay late_payment_flag",
        (paid | {"payment_date": "2025-06-25"}, [5, False]),
        (paid | {"payment_date": "2025-06-26"}, [6, True]),
        (paid | {"payment_date": "2025-06-18"}, [-2, False]),
        (paid, [None, False]),
        (
            paid | {"payment_date": "2025-06-26", "status": "Partially Paid"},
            [None, False],
        ),
        (paid | {"payment_date": "2025-06-26", "status": None}, [6, False]),
    )


def test_balances(spark):
    past_due = {"due_date": "2025-06-29"}
    assert_enriched_columns(
        spark,
        "outstanding_amount outstanding_amount_usd is_overdue days_open_as_of_snapshot",
        (past_due, [100, 100, True, 10]),
        (past_due | {"amount_paid": 120}, [0, 0, False, None]),
        (past_due | {"amount_paid": None}, [None, None, False, None]),
        (
            past_due | {"invoice_amount": 0.30, "amount_paid": 0.10},
            [0.20, 0.20, True, 10],
        ),
        (past_due | {"invoice_amount": 0.01, "currency": "MXN"}, [0.01, 0, True, 10]),
        (past_due | {"status": "Voided"}, [100, 100, False, None]),
        (
            past_due | {"status": None, "posting_date": "2025-07-02"},
            [100, 100, True, -2],
        ),
        ({"status": "Overdue"}, [100, 100, False, 10]),
    )


def test_aging_buckets(spark):
    assert_enriched_columns(
        spark,
        "days_past_due aging_bucket",
        ({"due_date": None}, [None, "Current"]),
        ({"due_date": "2025-06-30"}, [None, "Current"]),
        ({"due_date": "2025-06-29"}, [1, "0-30 Days"]),
        ({"due_date": "2025-05-31"}, [30, "0-30 Days"]),
        ({"due_date": "2025-05-30"}, [31, "31-60 Days"]),
        ({"due_date": "2025-05-01"}, [60, "31-60 Days"]),
        ({"due_date": "2025-04-30"}, [61, "61-90 Days"]),
        ({"due_date": "2025-04-01"}, [90, "61-90 Days"]),
        ({"due_date": "2025-03-31"}, [91, "90+ Days"]),
    )


def test_discount_outcomes(spark):
    offer = DISCOUNTED | {"discount_due_date": "2025-06-25"}
    assert_enriched_columns(
        spark,
        "is_discount_eligible captured_discount_value missed_discount_value",
        (offer | PAID | {"payment_date": "2025-06-25"}, [True, 2, 0]),
        (offer | PAID | {"payment_date": "2025-06-26"}, [True, 0, 2]),
        (
            offer | PAID | {"payment_date": "2025-06-24", "amount_paid": 98},
            [True, 2, 2],
        ),
        (offer | {"discount_due_date": "2025-06-30"}, [True, 0, 0]),
        (
            offer | {"discount_due_date": "2025-06-29", "currency": "EUR"},
            [True, 0, 2.14],
        ),
        (offer | {"status": "Voided", "currency": None}, [True, 0, None]),
        (offer | {"discount_terms": "1/10 Net 30"}, [False, 0, 0]),
        (offer | {"discount_amount": 0}, [False, 0, 0]),
        (DISCOUNTED, [False, 0, 0]),
    )


def test_purchase_order_match(spark):
    assert_enriched_columns(
        spark,
        "is_po_based has_po_exception first_pass_match",
        *[
            ({"po_number": blank}, [False] * 3)
            for blank in (None, "", "  ", "\t", "\u00a0")
        ],
        ({"po_number": "P", "status": "Blocked"}, [True, True, False]),
        ({"po_number": "P", "status": "Voided"}, [True, False, True]),
        ({"po_number": "P", "status": None}, [True, False, True]),
    )


def test_issue_types_and_precedence(spark):
    overdue = {"due_date": "2025-06-29"}
    missed_discount = overdue | DISCOUNTED | {"discount_due_date": "2025-06-25"}
    blocked = {"status": "Blocked"}
    in_review = {"status": "In Review"}
    assert_enriched_columns(
        spark,
        "issue_type urgency_level urgency_sort",
        ({}, ["", "", 9]),
        (
            missed_discount | blocked | {"posting_date": "2025-05-30"},
            ["Blocked Over 30 Days", "Red", 1],
        ),
        (
            in_review | {"posting_date": "2025-06-14"},
            ["In Review Over 15 Days", "Amber", 2],
        ),
        (missed_discount | {"vendor_num": "V0"}, ["Missed Discount", "Amber", 2]),
        (overdue | {"vendor_num": "V0"}, ["Duplicate Risk", "Yellow", 3]),
        (
            overdue | {"status": "Paid", "payment_date": "2025-06-30"},
            ["Late Payment", "Yellow", 3],
        ),
        (overdue | blocked, ["Overdue Invoice", "Red", 1]),
        (overdue | {"status": "Voided"}, ["Voided Invoice", "Yellow", 3]),
        ({"status": "Partially Paid"}, ["Partial Payment Outstanding", "Amber", 2]),
        (in_review | {"posting_date": "2025-06-15"}, ["Invoice In Review", "Amber", 2]),
        (blocked | {"posting_date": "2025-05-31"}, ["Blocked Invoice", "Red", 1]),
    )


def test_duplicate_risk_compares_only_consecutive_invoices(spark, at_either_size):
    def make_invoice(vendor, posting_date, amount=100):
        return {
            "vendor_num": vendor,
            "posting_date": posting_date,
            "invoice_amount": amount,
        }

    assert_enriched_columns(
        spark,
        "duplicate_risk_flag",
        (make_invoice("30 days", "2025-06-20"), [True]),
        (make_invoice("30 days", "2025-05-21"), [False]),
        (make_invoice("31 days", "2025-06-20"), [False]),
        (make_invoice("31 days", "2025-05-20"), [False]),
        (make_invoice("A, B, A", "2025-06-01"), [False]),
        (make_invoice("A, B, A", "2025-06-02", 50), [False]),
        (make_invoice("A, B, A", "2025-06-03"), [False]),
        (make_invoice("same day", "2025-06-01", 0), [False]),
        (make_invoice("same day", "2025-06-01", 0) | {"currency": "EUR"}, [True]),
        *[(make_invoice(None, "2025-06-01"), [False])] * 8,
        *[(make_invoice("undated", "junk"), [False])] * 8,
    )


def test_flags_all_but_one_duplicate_without_dropping_rows(spark, as_if_large):
    enriched_df = enriched(spark, *[{"invoice_num": "I", "vendor_num": "V"}] * 200, {})
    assert (
        sorted(values(enriched_df, "duplicate_risk_flag")) == [False] * 2 + [True] * 199
    )


def test_enrichment_is_independent_of_input_row_order(spark):
    rows = [
        {
            "invoice_num": "I",
            "vendor_num": "V",
            "cost_center": str(n),
            "invoice_amount": n // 2,
        }
        for n in range(9)
    ]
    shuffled = random.Random(0).sample(rows, len(rows))
    assert_same_rows(
        enriched(spark, *rows).collect(), enriched(spark, *shuffled).collect()
    )


def test_applies_custom_settings(spark):
    settings = Settings(date(2025, 9, 1), {"O'D": 2}, date_format="d/M/yyyy")
    raw_df = invoices(spark, {"due_date": "1/8/2025", "currency": "O'D"})
    columns = "posting_date", "days_past_due", "outstanding_amount_usd"
    assert values(enrich_invoices(raw_df, settings), *columns) == [(None, 31, 200)]


def test_recomputing_derived_columns_matches_full_enrichment(spark):
    raw_df = invoices(spark, {}, {"vendor_num": "V0"})
    later_settings = Settings(date(2025, 12, 31))
    recomputed_df = recompute_derived_columns(enrich_invoices(raw_df), later_settings)
    assert_same_rows(
        recomputed_df.collect(), enrich_invoices(raw_df, later_settings).collect()
    )
