"""Overall and monthly KPIs for enriched invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from duebook.functions.dates import month_index, month_start
from duebook.functions.expressions import derive, aliased_columns
from duebook.functions.money import cast_to_total, total
from duebook.functions.ratios import mean, percentage


def kpi_summary(enriched: DataFrame) -> DataFrame:
    """Return one row of spend, overdue exposure, days-to-pay, discount, PO and exception KPIs."""
    return enriched.agg(*kpi_measures())


def kpi_measures() -> list[Column]:
    """Return the KPI aggregate expressions, usable with any grouping of enriched invoices.

    The capture rate's denominator is captured plus missed discounts, not all eligible discounts.
    """
    captured = "count_if(discount_captured_calc)"
    missed = "count_if(discount_missed_calc)"
    po_based = "count_if(is_po_based)"
    first_pass = "count_if(first_pass_match)"
    return aliased_columns(
        total_invoices="count(*)",
        total_spend_usd=total("invoice_amount_usd"),
        overdue_count="count_if(is_overdue)",
        overdue_usd=total("outstanding_amount_usd", where="is_overdue"),
        avg_days_to_pay=mean("days_to_pay"),
        discount_eligible="count_if(is_discount_eligible)",
        discount_captured=captured,
        discount_missed=missed,
        discount_matured=f"{captured} + {missed}",
        discount_capture_rate_pct=percentage(
            captured, f"{captured} + {missed}", places=0
        ),
        missed_discount_usd=total("missed_discount_value"),
        po_based=po_based,
        first_pass=first_pass,
        first_pass_rate_pct=percentage(first_pass, po_based, places=0),
        exceptions="count_if(is_exception)",
    )


def currency_mix(invoices: DataFrame) -> DataFrame:
    """Return the invoice count per original currency, most frequent first."""
    return (
        invoices.where("currency IS NOT NULL")
        .groupBy("currency")
        .agg(*aliased_columns(invoice_count="count(*)"))
        .orderBy(desc("invoice_count"), "currency")
    )


def monthly_kpis_by_company(enriched: DataFrame) -> DataFrame:
    """Return each company's monthly spend and exception rate, with year-to-date spend and growth.

    Month-over-month and year-over-year growth are null unless the baseline calendar month had
    positive spend. The windows run over monthly totals, so large companies do not cause skew.
    """

    def build_lagged_spend_expr(months: int) -> str:
        return (
            f"sum(spend_usd) OVER (PARTITION BY company_code ORDER BY {month_index('month_start')}"
            f" RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING)"
        )

    def build_growth_expr(baseline: str) -> str:
        return f"IF({baseline} > 0, {percentage(f'spend_usd - {baseline}', baseline)}, NULL)"

    measures = aliased_columns(
        invoice_count="count(*)",
        exception_rate_pct=percentage("count_if(is_exception)", "count(*)"),
        spend_usd=total("invoice_amount_usd"),
    )
    ytd_window = "PARTITION BY company_code, year(month_start) ORDER BY month_start"
    return (
        enriched.where("posting_date IS NOT NULL")
        .groupBy(
            "company_code", *aliased_columns(month_start=month_start("posting_date"))
        )
        .agg(*measures)
        .transform(
            derive,
            last_month=build_lagged_spend_expr(1),
            last_year=build_lagged_spend_expr(12),
        )
        .transform(
            derive,
            ytd_spend_usd=cast_to_total(f"sum(spend_usd) OVER ({ytd_window})"),
            month_growth_pct=build_growth_expr("last_month"),
            year_growth_pct=build_growth_expr("last_year"),
        )
        .drop("last_month", "last_year")
    )
