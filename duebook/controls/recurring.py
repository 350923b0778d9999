"""Detection of fixed monthly charges, which can be false positives in the duplicate check."""

from datetime import date

from pyspark.sql import DataFrame

from duebook.enrichment.rules import NOT_VOIDED
from duebook.functions.dates import month_index
from duebook.functions.expressions import derive, literal, aliased_columns
from duebook.operators.grouping import join_lookup
from duebook.settings import REPORTING_DATE
from duebook.sources.scratch import materialize

_CHARGE_KEY = ("vendor_num", "currency", "invoice_amount")


def recurring_charges(
    enriched: DataFrame, snapshot: date = REPORTING_DATE, min_months: int = 3
) -> DataFrame:
    """Return one row per series of consecutive posting months with the same vendor and amount.

    ``doubled_months`` counts months with multiple invoices, which are the ones to review.
    ``flagged_invoices`` counts invoices flagged as duplicate risks, including false positives.
    ``is_running`` means the series reaches the month before the snapshot. Voided rows are excluded.
    """
    postings = materialize(
        enriched.where(f"invoice_amount > 0 AND {NOT_VOIDED}")
        .select(*_CHARGE_KEY, "invoice_num", "posting_date", "duplicate_risk_flag")
        .dropna()
        .transform(derive, month=month_index("posting_date"))
    )
    # Each charge has one row per month here, so the window partitions stay small.
    partition_keys = ", ".join(_CHARGE_KEY)
    series_window = f"OVER (PARTITION BY {partition_keys}, series)"
    row_number = f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY month)"
    series_months = (
        postings.groupBy(*_CHARGE_KEY, "month")
        .agg(*aliased_columns(is_doubled="min(invoice_num) != max(invoice_num)"))
        .transform(derive, series=f"month - {row_number}")
        .transform(
            derive,
            month_count=f"int(count(*) {series_window})",
            doubled_months=f"int(count_if(is_doubled) {series_window})",
        )
        .where(f"month_count >= {min_months}")
    )
    aggregations = aliased_columns(
        first_posted="min(posting_date)",
        last_posted="max(posting_date)",
        month_count="max(month_count)",
        invoice_count="count(DISTINCT invoice_num)",
        doubled_months="max(doubled_months)",
        flagged_invoices="count(DISTINCT IF(duplicate_risk_flag, invoice_num, NULL))",
        is_running=f"max(month) >= {month_index(literal(snapshot))} - 1",
    )
    series_postings = join_lookup(postings, series_months, [*_CHARGE_KEY, "month"])
    return (
        series_postings.groupBy(*_CHARGE_KEY, "series")
        .agg(*aggregations)
        .drop("series")
    )
