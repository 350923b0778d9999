"""Batch job that builds the dashboard tables from raw invoices."""

from pyspark.sql import DataFrame

from duebook.enrichment.enrich import enrich_invoices
from duebook.plans.bundle import Report, publish_reports
from duebook.reports import dashboard, kpis
from duebook.schema import REQUIRED_COLUMNS, require_columns
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.scratch import materialize, scratch_scope

TABLES = (
    Report(kpis.kpi_summary, "Headline figures", "total_spend_usd"),
    Report(kpis.currency_mix, "Invoices per currency", "invoice_count"),
    Report(
        dashboard.monthly_invoice_volume, "Invoices and spend per month", "spend_usd"
    ),
    Report(dashboard.vendor_activity, "Activity per vendor", "exception_count"),
    Report(dashboard.aging_summary, "Unpaid balance by age", "balance_usd"),
    Report(dashboard.payment_status_summary, "Invoices per status", "spend_usd"),
    Report(
        dashboard.overdue_exposure, "Overdue balance per vendor", "total_overdue_usd"
    ),
    Report(dashboard.on_time_performance, "Punctuality per month", "on_time"),
    Report(dashboard.review_blocked_monitor, "Invoices on hold", "balance_usd"),
)

_INPUT_COLUMNS = """
    vendor_name posting_date currency status invoice_amount amount_paid
    invoice_amount_usd amount_paid_usd outstanding_amount_usd aging_bucket is_overdue
    days_to_pay days_open_as_of_snapshot late_payment_flag is_exception
    is_discount_eligible discount_captured_calc discount_missed_calc missed_discount_value
    is_po_based first_pass_match has_po_exception blocked_over_30_days in_review_over_15_days
""".split()


@scratch_scope()
def refresh_dashboard(
    invoices: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    file_format: str = "parquet",
) -> DataFrame:
    """Enrich the invoices once, overwrite the nine tables in ``folder`` and return their manifest.

    Raises:
        ValueError: If a required column or ``vendor_name`` is missing. Checked before processing.
    """
    require_columns(invoices.columns, [*REQUIRED_COLUMNS, "vendor_name"])
    enriched_df = materialize(
        enrich_invoices(invoices, settings).selectExpr(*_INPUT_COLUMNS)
    )
    return publish_reports(enriched_df, TABLES, folder, file_format)
