"""The eight standard business reports. Each takes enriched invoices and returns sorted results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from duebook.enrichment.exceptions import urgency_sort
from duebook.enrichment.rules import IS_PAID
from duebook.functions.expressions import derive, aliased_columns
from duebook.functions.ratios import mean, percentage
from duebook.operators.grouping import SkewAwareGrouping
from duebook.operators.ordered import sort_evenly, with_cumulative_sum
from duebook.sources.scratch import reusable

PARETO_SHARE_PCT = 80


def aggregate_on_time_payments(enriched: DataFrame, group_key: str) -> DataFrame:
    """Aggregate on-time metrics for paid invoices by key. Missing dates count as on time."""
    on_time_count = "count_if(NOT late_payment_flag)"
    aggregations = aliased_columns(
        total_invoices="count(*)",
        on_time=on_time_count,
        late="count_if(late_payment_flag)",
        on_time_rate_pct=percentage(on_time_count, "count(*)"),
        avg_days_to_pay=mean("days_to_pay"),
    )
    return enriched.where(IS_PAID).groupBy(group_key).agg(*aggregations)


def late_payment_frequency(enriched: DataFrame) -> DataFrame:
    """Rank vendors with late payments by late rate. Vendors with the same name are combined."""
    columns = aliased_columns(
        total_paid="total_invoices",
        paid_late="late",
        late_rate_pct=percentage("late", "total_invoices"),
    )
    return (
        aggregate_on_time_payments(enriched, "vendor_name")
        .where("late > 0")
        .select("vendor_name", *columns, "avg_days_to_pay")
        .orderBy(desc("late_rate_pct"), asc_nulls_last("vendor_name"))
    )


def days_to_pay_by_expense(enriched: DataFrame) -> DataFrame:
    """Return days-to-pay statistics per expense type, lowest average first."""
    aggregations = aliased_columns(
        paid_invoices="count(*)",
        avg_days_to_pay=mean("days_to_pay"),
        fastest="min(days_to_pay)",
        slowest="max(days_to_pay)",
    )
    return (
        enriched.where(f"{IS_PAID} AND days_to_pay IS NOT NULL")
        .groupBy("expense_type")
        .agg(*aggregations)
        .orderBy("avg_days_to_pay", asc_nulls_last("expense_type"))
    )


def overdue_by_cost_center(enriched: DataFrame) -> DataFrame:
    """Return the overdue balance per cost center, largest first."""
    aggregations = aliased_columns(
        overdue_invoices="count(*)",
        overdue_exposure_usd="sum(outstanding_amount_usd)",
        avg_days_past_due=mean("days_past_due"),
        oldest_days="max(days_past_due)",
    )
    return (
        enriched.where("is_overdue")
        .groupBy("cost_center")
        .agg(*aggregations)
        .orderBy(desc("overdue_exposure_usd"), asc_nulls_last("cost_center"))
    )


def pareto_vendor_spend(enriched: DataFrame) -> DataFrame:
    """Rank all vendors by spend and flag those whose cumulative share is at most 80 percent.

    Ties share the same cumulative percentage. The vendor that crosses the threshold is not flagged.
    """
    vendor_spend = reusable(
        enriched.groupBy("vendor_name").agg(
            *aliased_columns(total_spend_usd="sum(invoice_amount_usd)")
        )
    )
    ranked = with_cumulative_sum(
        vendor_spend,
        SkewAwareGrouping.measure(vendor_spend),
        order="-total_spend_usd",
        value="total_spend_usd",
    )
    share_columns = aliased_columns(
        spend_pct=percentage("total_spend_usd", "overall", places=2),
        cumulative_pct=percentage("cumulative", "overall", places=2),
    )
    return derive(
        ranked.select("vendor_name", "total_spend_usd", *share_columns),
        in_top_80=f"IF(cumulative_pct <= {PARETO_SHARE_PCT}, 'Yes', 'No')",
    ).orderBy(desc("total_spend_usd"), asc_nulls_last("vendor_name"))


def missed_discount_by_vendor(enriched: DataFrame) -> DataFrame:
    """Return captured and missed discounts per vendor, largest missed value first."""
    aggregations = aliased_columns(
        eligible_invoices="count(*)",
        captured="count_if(discount_captured_calc)",
        missed="count_if(discount_missed_calc)",
        value_captured_usd="sum(captured_discount_value)",
        value_missed_usd="sum(missed_discount_value)",
    )
    return (
        enriched.where("is_discount_eligible")
        .groupBy("vendor_name")
        .agg(*aggregations)
        .orderBy(desc("value_missed_usd"), asc_nulls_last("vendor_name"))
    )


def on_time_by_payment_method(enriched: DataFrame) -> DataFrame:
    """Return the on-time rate per non-empty payment method, highest first."""
    on_time_rates = aggregate_on_time_payments(
        enriched.where("payment_method != ''"), "payment_method"
    )
    return on_time_rates.orderBy(desc("on_time_rate_pct"), "payment_method")


def longest_blocked_invoices(enriched: DataFrame) -> DataFrame:
    """Return all blocked invoices, oldest first, with full amounts rather than open balances."""
    columns = aliased_columns(
        amount_usd="invoice_amount_usd",
        posted="posting_date",
        days_blocked="days_open_as_of_snapshot",
        urgency="urgency_level",
    )
    return (
        enriched.where("status = 'Blocked'")
        .select("invoice_num", "vendor_name", "expense_type", *columns)
        .transform(reusable)
        .transform(sort_evenly, desc("days_blocked"), asc_nulls_last("invoice_num"))
    )


def exception_summary(enriched: DataFrame) -> DataFrame:
    """Return count, exposure and average age per issue type and urgency, most urgent first."""
    aggregations = aliased_columns(
        invoice_count="count(*)",
        total_exposure_usd="sum(outstanding_amount_usd)",
        avg_days_open=mean("days_open_as_of_snapshot"),
    )
    return (
        enriched.where("is_exception")
        .groupBy("issue_type", *aliased_columns(urgency="urgency_level"))
        .agg(*aggregations)
        .orderBy(
            expr(urgency_sort("urgency")), desc("total_exposure_usd"), "issue_type"
        )
    )
