"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from duebook import EnrichedLedger, enrich_rows
from duebook.reports import estimates, queries
from tests.builders import create_df, invoices, values
from tests.comparison import assert_same_rows


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    ledger_path = str(data_dir / "sf0.1")
    measures = ["days_to_pay", "invoice_amount_usd"]
    paid_df = EnrichedLedger(spark, ledger_path).enriched.where("status = 'Paid'")
    values_by_group = {}
    for expense_type, *measure_values in values(paid_df, "expense_type", *measures):
        for measure, value in zip(measures, measure_values, strict=True):
            if value is not None:
                values_by_group.setdefault((expense_type, measure), []).append(value)

    estimated = queries.approx_payment_percentiles(spark, ledger_path).collect()
    assert len(estimated) == len(values_by_group)
    for row in estimated:
        sorted_values = sorted(values_by_group[row.expense_type, row.measure])
        tolerance = 1 + len(sorted_values) / 1000
        assert row.value_count == len(sorted_values)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(sorted_values)
                <= max_rank + tolerance
            )


def test_approx_active_vendors_are_close_to_exact_counts(spark, data_dir):
    ledger_path = str(data_dir / "sf0.1")
    posted_df = EnrichedLedger(spark, ledger_path).dated.dropna(
        subset=["vendor_num", "posting_date"]
    )
    vendors = {}
    for company, day, vendor in values(
        posted_df, "company_code", "posting_date", "vendor_num"
    ):
        vendors.setdefault((company, day.year * 12 + day.month), []).append(vendor)

    estimated = queries.approx_active_vendors(spark, ledger_path).collect()
    assert len(estimated) == len(vendors)
    for row in estimated:
        month_index = row.month_start.year * 12 + row.month_start.month
        monthly_vendors = [
            vendors.get((row.company_code, month_index - lag), []) for lag in range(12)
        ]
        assert row.invoice_count == len(monthly_vendors[0])
        assert row.month_vendors == pytest.approx(
            len(set(monthly_vendors[0])), rel=0.03, abs=2
        )
        assert row.trailing_vendors == pytest.approx(
            len(set().union(*monthly_vendors)), rel=0.03, abs=2
        )


def test_trailing_window_spans_twelve_calendar_months(spark):
    postings = [
        ("A", "2024-06-30"),
        ("", "2024-07-01"),
        ("B", "2025-06-01"),
        ("B", "2025-06-02"),
    ]
    postings += [(None, "2025-06-01"), ("C", "junk")]
    rows = [
        {"vendor_num": v, "posting_date": day, "company_code": None}
        for v, day in postings
    ]
    sketches_df = estimates.monthly_vendor_sketches(enrich_rows(invoices(spark, *rows)))
    assert values(estimates.active_vendors(sketches_df).orderBy("month_start")) == [
        (None, date(2024, 6, 1), 1, 1, 1),
        (None, date(2024, 7, 1), 1, 1, 2),
        (None, date(2025, 6, 1), 2, 1, 2),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_detects_heavy_hitter_at_threshold_in_high_cardinality_input(spark, partitions):
    vendor_nums = (
        ["on the line"] * 50
        + ["below"] * 49
        + [str(n) for n in range(9901)]
        + [None] * 500
    )
    invoices_df = create_df(spark, {"vendor_num": "string"}, zip(vendor_nums)).coalesce(
        partitions
    )
    assert_same_rows(
        estimates.heavy_vendors(invoices_df).collect(), [("on the line", 50, 10_000)]
    )


def test_stored_sketches_merge_across_batches(spark, tmp_path):
    table = estimates.VendorSketchTable(spark, str(tmp_path))
    for batch_id, vendors in [("first", "AB"), ("second", "BC"), ("first", "AB")]:
        table.add(
            batch_id,
            enrich_rows(invoices(spark, *[{"vendor_num": v} for v in vendors])),
        )
    assert values(table.active_vendors()) == [("C1", date(2025, 6, 1), 4, 3, 3)]
