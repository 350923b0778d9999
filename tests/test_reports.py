"""Tests for sort order, exact rounding and reconciliation, which SQL comparisons do not cover."""

import pytest

from duebook.functions.expressions import aliased_columns
from duebook.functions.ratios import mean, percentage
from duebook.reports import adhoc, queries, questions
from duebook.treasury.queries import discount_opportunities
from tests.builders import PAID, enriched, values

_URGENCY_RANK = "array_position(array('Red', 'Amber', 'Yellow'), urgency)"
SORT_KEYS = {
    queries.late_payment_frequency: ["-late_rate_pct", "vendor_name"],
    queries.days_to_pay_by_expense: ["avg_days_to_pay", "expense_type"],
    queries.overdue_by_cost_center: ["-overdue_exposure_usd", "cost_center"],
    queries.pareto_vendor_spend: ["-total_spend_usd", "vendor_name"],
    queries.missed_discount_by_vendor: ["-value_missed_usd", "vendor_name"],
    queries.on_time_by_payment_method: ["-on_time_rate_pct", "payment_method"],
    queries.longest_blocked_invoices: ["-days_blocked", "invoice_num"],
    queries.exception_summary: [_URGENCY_RANK, "-total_exposure_usd", "issue_type"],
    queries.currency_mix: ["-invoice_count", "currency"],
    queries.monthly_invoice_volume: ["month_start"],
    queries.aging_summary: ["aging_bucket != 'Current'", "aging_bucket"],
    discount_opportunities: ["days_left", "-discount_usd", "invoice_num"],
}


@pytest.mark.parametrize("query", SORT_KEYS, ids=lambda query: query.__name__)
def test_reports_are_sorted_with_nulls_last(spark, data_dir, query):
    keys = (
        query(spark, str(data_dir / "sf0.01")).selectExpr(*SORT_KEYS[query]).collect()
    )
    assert len(keys) > 1
    assert keys == sorted(
        keys, key=lambda row: [(value is None, value) for value in row]
    )


def test_ratios_round_half_away_from_zero(spark):
    ratios = aliased_columns(
        half=percentage("201", "20000", places=2),
        negative_half=percentage("-1", "16"),
        negative_base=percentage("1", "-8", places=0),
        just_below_half=percentage(
            "62499999999999999999.99", "1000000000000000000000.00"
        ),
        no_base=percentage("1", "0"),
    )
    assert values(spark.range(1).select(*ratios)) == [(1.01, -6.3, -13, 6.2, None)]
    means = aliased_columns(some=mean("IF(id = 0, 3, 0)"), none=mean("int(NULL)"))
    assert values(spark.range(20).agg(*means)) == [(0.2, None)]


@pytest.mark.parametrize(
    ("spends", "expected"),
    [
        ([50, 30, 20], [(50, "Yes"), (80, "Yes"), (100, "No")]),
        ([90, 10], [(90, "No"), (100, "No")]),
        (
            [40, 20, 20, 10, 10, None],
            [(40, "Yes"), (80, "Yes"), (80, "Yes"), *[(100, "No")] * 3],
        ),
        ([10, -10], [(None, "No"), (None, "No")]),
    ],
)
def test_pareto_cumulative_percentages(spark, at_either_size, spends, expected):
    rows = [
        {"vendor_name": str(n), "invoice_amount": spend}
        for n, spend in enumerate(spends)
    ]
    report = questions.pareto_vendor_spend(enriched(spark, *rows))
    assert values(report, "cumulative_pct", "in_top_80") == expected


def test_null_payment_date_counts_as_on_time(spark):
    df = enriched(
        spark, *[PAID | {"payment_method": method} for method in ("ACH", "", None)]
    )
    assert values(questions.on_time_by_payment_method(df)) == [
        ("ACH", 1, 1, 0, 100, None)
    ]


def test_report_totals_reconcile_with_kpis(spark, data_dir):
    ledger_path = str(data_dir / "sf0.001")
    kpis = queries.kpi_summary(spark, ledger_path).first()

    def sum_column(query, column):
        return query(spark, ledger_path).selectExpr(f"sum({column})").first()[0]

    assert (
        sum_column(queries.overdue_by_cost_center, "overdue_exposure_usd")
        == kpis.overdue_usd
    )
    assert sum_column(queries.overdue_exposure, "total_overdue_usd") == kpis.overdue_usd
    assert sum_column(queries.exception_summary, "invoice_count") == kpis.exceptions
    assert (
        sum_column(queries.monthly_invoice_volume, "spend_usd") == kpis.total_spend_usd
    )
    assert (
        sum_column(queries.payment_status_summary, "invoice_count")
        == kpis.total_invoices
    )


def test_adhoc_sql_uses_latest_view_and_binds_parameters(spark):
    sql = "SELECT count(*) FROM ap_data WHERE aging_bucket = :bucket"
    assert values(adhoc.run_sql(enriched(spark, {}), sql, bucket="Current")) == [(1,)]
    assert values(adhoc.run_sql(enriched(spark, {}, {}), sql, bucket="Current")) == [
        (2,)
    ]
