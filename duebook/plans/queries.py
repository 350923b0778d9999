"""Jobs that read a ledger folder, write to a scratch folder and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from duebook.enrichment.ledger import EnrichedLedger
from duebook.plans.dashboard_job import refresh_dashboard
from duebook.plans.enriched_table import EnrichedTable
from duebook.plans.export_intake import ExportIngestor
from duebook.plans.invoice_table import InvoiceTable
from duebook.plans.month_end import read_kpi_history, run_month_end
from duebook.plans.vendor_statements import write_vendor_statements
from duebook.settings import DEFAULT_SETTINGS, FOLLOW_UP_MONTHS, Settings
from duebook.sources.branch_exports import check_headers
from duebook.sources.ledger import Ledger
from duebook.sources.scratch import create_scratch_folder


def required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each branch export with the required columns missing from its header."""
    return check_headers(Ledger(spark, folder).export_lines)


def ingest_invoice_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the branch exports and return the accepted, typed invoices."""
    return _load_exports(spark, folder).invoices()


def export_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined branch export records with their raw text and rejection reason."""
    return _load_exports(spark, folder).quarantine()


def _load_exports(spark: SparkSession, folder: str) -> ExportIngestor:
    ingestor = ExportIngestor(spark, create_scratch_folder(spark))
    ingestor.load(Ledger(spark, folder).export_lines)
    return ingestor


def dashboard_refresh_job(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh the dashboard and return the row count and control total of each table written."""
    manifest = refresh_dashboard(
        Ledger(spark, folder).export, create_scratch_folder(spark), settings
    )
    return manifest.selectExpr("report AS table_name", "row_count", "control_total")


def month_end_reporting_run(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return KPI history for the last three month ends, stopping and resuming the run halfway."""
    export = Ledger(spark, folder).export
    output_folder = create_scratch_folder(spark)
    month_ends = [settings.month_end(-months_ago) for months_ago in range(3)]
    run_month_end(export, output_folder, month_ends, settings, max_stages=3)
    run_month_end(export, output_folder, month_ends, settings)
    return read_kpi_history(spark, output_folder)


def vendor_statement_job(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each vendor's account statement up to the snapshot date, with a running balance."""
    ledger = EnrichedLedger(spark, folder, settings)
    output_folder = create_scratch_folder(spark)
    return write_vendor_statements(
        ledger.dated, ledger.payments, settings.snapshot, output_folder
    )


def merge_invoice_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the invoice table in monthly batches and return the result."""
    ledger = Ledger(spark, folder)
    table = InvoiceTable(spark, create_scratch_folder(spark))
    table.load(ledger.invoices)
    table.merge_by_month(ledger.changes)
    return table.read()


def incremental_enrichment(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply the change feed to an enriched table; return balances, duplicate flags and issues."""
    ledger = Ledger(spark, folder)
    follow_up_settings = settings.at(settings.month_end(FOLLOW_UP_MONTHS))
    table = EnrichedTable(spark, create_scratch_folder(spark), follow_up_settings)
    table.load(ledger.invoices)
    table.apply(ledger.changes)
    return table.read().select(
        "invoice_num",
        "vendor_num",
        "status",
        "posting_date",
        "outstanding_amount_usd",
        "aging_bucket",
        "duplicate_risk_flag",
        "issue_type",
        "urgency_level",
    )
