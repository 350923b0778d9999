"""Dashboard views and drill-downs, each computed from enriched invoices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, asc_nulls_last, col, lit

from duebook.enrichment.rules import (
    CURRENT_BUCKET,
    HOLD_LIMIT_DAYS,
    IS_UNSETTLED,
    OVERDUE_BUCKETS,
)
from duebook.functions.dates import month_label, month_start
from duebook.functions.expressions import derive, literal, aliased_columns, is_in
from duebook.functions.money import total
from duebook.operators.top import top_n_per_group
from duebook.reports.questions import aggregate_on_time_payments

_EXPOSURE_COLUMNS = (
    "days_0_30_usd",
    "days_31_60_usd",
    "days_61_90_usd",
    "days_over_90_usd",
)
_DRILL_DOWN_LEVELS = ("company_code", "cost_center", "expense_type")


def monthly_invoice_volume(enriched: DataFrame) -> DataFrame:
    """Return invoice count and spend per posting month, oldest first and undated invoices last."""
    return (
        enriched.groupBy(*aliased_columns(month_start=month_start("posting_date")))
        .agg(
            *aliased_columns(
                invoice_count="count(*)", spend_usd="sum(invoice_amount_usd)"
            )
        )
        .transform(derive, posting_month_label=month_label("month_start"))
        .select("month_start", "posting_month_label", "invoice_count", "spend_usd")
        .orderBy(asc_nulls_last("month_start"))
    )


def vendor_activity(enriched: DataFrame) -> DataFrame:
    """Return invoice count, spend, amount paid, balance and exception count per vendor name."""
    measures = aliased_columns(
        invoice_count="count(*)",
        spend_usd="sum(invoice_amount_usd)",
        paid_usd="sum(amount_paid_usd)",
        outstanding_usd="sum(outstanding_amount_usd)",
        exception_count="count_if(is_exception)",
    )
    return enriched.groupBy("vendor_name").agg(*measures)


def aging_summary(enriched: DataFrame) -> DataFrame:
    """Return the unsettled balance per aging bucket, sorted from current to most overdue."""
    bucket_order = lit([CURRENT_BUCKET, *OVERDUE_BUCKETS])
    return (
        enriched.where(IS_UNSETTLED)
        .groupBy("aging_bucket")
        .agg(
            *aliased_columns(
                invoice_count="count(*)", balance_usd="sum(outstanding_amount_usd)"
            )
        )
        .orderBy(array_position(bucket_order, col("aging_bucket")))
    )


def payment_status_summary(enriched: DataFrame) -> DataFrame:
    """Return invoice count, spend and balance per raw status value in the export."""
    measures = aliased_columns(
        invoice_count="count(*)",
        spend_usd="sum(invoice_amount_usd)",
        balance_usd="sum(outstanding_amount_usd)",
    )
    return enriched.groupBy("status").agg(*measures)


def overdue_exposure(enriched: DataFrame) -> DataFrame:
    """Return the overdue balance per vendor name, with one column per overdue aging bucket."""
    bucket_totals = {
        column: total(
            "outstanding_amount_usd", where=f"aging_bucket = {literal(bucket)}"
        )
        for column, bucket in zip(_EXPOSURE_COLUMNS, OVERDUE_BUCKETS, strict=True)
    }
    measures = aliased_columns(
        **bucket_totals, total_overdue_usd=total("outstanding_amount_usd")
    )
    return enriched.where("is_overdue").groupBy("vendor_name").agg(*measures)


def on_time_performance(enriched: DataFrame) -> DataFrame:
    """Return the on-time payment rate per posting month."""
    return aggregate_on_time_payments(
        derive(enriched, month_start=month_start("posting_date")), "month_start"
    )


def review_blocked_monitor(enriched: DataFrame) -> DataFrame:
    """Return counts, balance and maximum days open for the Blocked and In Review statuses."""
    measures = aliased_columns(
        invoice_count="count(*)",
        stalled_count="count_if(blocked_over_30_days OR in_review_over_15_days)",
        po_exception_count="count_if(has_po_exception)",
        balance_usd="sum(outstanding_amount_usd)",
        max_days_open="max(days_open_as_of_snapshot)",
    )
    return (
        enriched.where(is_in("status", HOLD_LIMIT_DAYS))
        .groupBy("status")
        .agg(*measures)
    )


def exception_worklist(enriched: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the top unsettled exceptions per company and cost center, by urgency, then balance."""
    sort_order = "urgency_sort, balance_usd DESC, invoice_num NULLS LAST, issue_type"
    exceptions = derive(
        enriched.where(f"is_exception AND {IS_UNSETTLED}"),
        balance_usd="outstanding_amount_usd",
    )
    group_keys = ["company_code", "cost_center"]
    return top_n_per_group(exceptions, group_keys, sort_order, top_n).select(
        *group_keys,
        "place",
        "invoice_num",
        "issue_type",
        "urgency_level",
        "balance_usd",
    )


def spend_rollup(enriched: DataFrame) -> DataFrame:
    """Return totals overall (``depth`` 0) and by company (1), cost center (2) and expense type (3).

    Invoices are pre-aggregated by vendor, so the rollup expands only those rows to its four levels.
    """
    vendor_totals = enriched.groupBy(*_DRILL_DOWN_LEVELS, "vendor_num").agg(
        *aliased_columns(
            invoices="count(*)",
            spend="sum(invoice_amount_usd)",
            overdue=total("outstanding_amount_usd", where="is_overdue"),
        )
    )
    # A rollup of empty input has no grand total row, so add a zero-count placeholder.
    placeholder = enriched.sparkSession.sql("SELECT 0L AS invoices")
    measures = aliased_columns(
        depth=f"{len(_DRILL_DOWN_LEVELS)} - bit_count(grouping_id())",
        invoice_count="sum(invoices)",
        vendor_count="count(DISTINCT vendor_num)",
        spend_usd=total("spend"),
        overdue_usd=total("overdue"),
    )
    return (
        vendor_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*_DRILL_DOWN_LEVELS)
        .agg(*measures)
        .where("depth = 0 OR invoice_count > 0")
        .selectExpr("depth", "* EXCEPT (depth)")
    )
