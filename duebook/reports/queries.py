"""Report query entry points that read from a ledger folder.

Each query applies only the enrichment it needs, so most shuffle only for their own aggregation.
Filters on derived flags cannot be pushed down, so some queries pre-filter on the source columns.
"""

from pyspark.sql import DataFrame, SparkSession

from duebook.enrichment import rules
from duebook.enrichment.ledger import EnrichedLedger
from duebook.reports import adhoc, dashboard, estimates, kpis, questions, vendors
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.ledger import Ledger
from duebook.sources.scratch import create_scratch_folder

OVERDUE_BY_ACCOUNT_AND_MONTH = """
    SELECT gl_account,
           posting_month_label,
           count(*) AS overdue_invoices,
           sum(outstanding_amount_usd) AS overdue_usd,
           count_if(duplicate_risk_flag) AS duplicate_risks
    FROM ap_data
    WHERE is_overdue
    GROUP BY gl_account, posting_month_label
"""


def adhoc_sql_view(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    question: str = OVERDUE_BY_ACCOUNT_AND_MONTH,
) -> DataFrame:
    """Run a SQL query against ``ap_data``. Defaults to overdue totals by account and month."""
    return adhoc.run_sql(EnrichedLedger(spark, folder, settings).enriched, question)


def late_payment_frequency(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the vendors that are most often paid late."""
    ledger = EnrichedLedger(spark, folder, settings)
    return questions.late_payment_frequency(ledger.timed)


def days_to_pay_by_expense(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return days-to-pay statistics per expense type."""
    ledger = EnrichedLedger(spark, folder, settings)
    return questions.days_to_pay_by_expense(ledger.timed)


def overdue_by_cost_center(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return overdue exposure per cost center."""
    ledger = EnrichedLedger(spark, folder, settings)
    return questions.overdue_by_cost_center(ledger.aged.where(rules.IS_UNSETTLED))


def pareto_vendor_spend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all vendors by spend and flag those within the top 80 percent of total spend."""
    ledger = EnrichedLedger(spark, folder, settings)
    return questions.pareto_vendor_spend(ledger.converted)


def missed_discount_by_vendor(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return captured and missed discounts per vendor."""
    discount_invoices = EnrichedLedger(spark, folder, settings).converted.where(
        rules.OFFERS_DISCOUNT
    )
    return questions.missed_discount_by_vendor(
        rules.assess_discounts(discount_invoices, settings)
    )


def on_time_by_payment_method(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the on-time rate per payment method."""
    ledger = EnrichedLedger(spark, folder, settings)
    return questions.on_time_by_payment_method(ledger.timed)


def longest_blocked_invoices(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all blocked invoices, oldest first."""
    ledger = EnrichedLedger(spark, folder, settings)
    return questions.longest_blocked_invoices(ledger.enriched)


def exception_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize exceptions by issue type for the controller's month-end review."""
    ledger = EnrichedLedger(spark, folder, settings)
    return questions.exception_summary(ledger.enriched)


def kpi_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the headline KPIs as a single row."""
    ledger = EnrichedLedger(spark, folder, settings)
    return kpis.kpi_summary(ledger.enriched)


def currency_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize invoices by original currency."""
    return kpis.currency_mix(Ledger(spark, folder).invoices)


def monthly_kpis_by_company(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly spend, growth and exception rate per company."""
    ledger = EnrichedLedger(spark, folder, settings)
    return kpis.monthly_kpis_by_company(ledger.enriched)


def monthly_invoice_volume(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return invoice volume and spend per posting month."""
    ledger = EnrichedLedger(spark, folder, settings)
    return dashboard.monthly_invoice_volume(ledger.converted)


def vendor_activity(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return invoice counts, amounts and exceptions per vendor name."""
    ledger = EnrichedLedger(spark, folder, settings)
    return dashboard.vendor_activity(ledger.enriched)


def aging_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the outstanding balance per aging bucket."""
    ledger = EnrichedLedger(spark, folder, settings)
    return dashboard.aging_summary(ledger.aged)


def payment_status_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return invoice count, spend and balance per status."""
    ledger = EnrichedLedger(spark, folder, settings)
    return dashboard.payment_status_summary(ledger.aged)


def overdue_exposure(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the overdue balance per vendor name and aging bucket."""
    ledger = EnrichedLedger(spark, folder, settings)
    return dashboard.overdue_exposure(ledger.aged.where(rules.IS_UNSETTLED))


def on_time_performance(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the on-time rate per posting month."""
    ledger = EnrichedLedger(spark, folder, settings)
    return dashboard.on_time_performance(ledger.timed)


def review_blocked_monitor(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count, age and balance of blocked and in-review invoices."""
    ledger = EnrichedLedger(spark, folder, settings)
    flagged_invoices = rules.add_order_match(rules.flag_stalled(ledger.aged, settings))
    return dashboard.review_blocked_monitor(flagged_invoices)


def exception_worklist(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the 25 most urgent exceptions per company and cost center."""
    ledger = EnrichedLedger(spark, folder, settings)
    return dashboard.exception_worklist(ledger.enriched)


def spend_rollup(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return rollup totals by company, cost center and expense type."""
    ledger = EnrichedLedger(spark, folder, settings)
    return dashboard.spend_rollup(ledger.aged)


def vendor_scorecard(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each vendor's spend rank and performance metrics."""
    ledger = EnrichedLedger(spark, folder, settings)
    return vendors.vendor_scorecard(ledger.enriched, ledger.vendors)


def vendor_concentration_by_expense(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return vendor concentration metrics per expense type."""
    ledger = EnrichedLedger(spark, folder, settings)
    return vendors.vendor_concentration_by_expense(ledger.converted)


def vendor_group_spend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return spend per vendor and per ultimate parent."""
    ledger = EnrichedLedger(spark, folder, settings)
    return vendors.vendor_group_spend(ledger.converted, ledger.vendors)


def approx_payment_percentiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate percentiles of days to pay and invoice amount per expense type."""
    ledger = EnrichedLedger(spark, folder, settings)
    return estimates.payment_percentiles(rules.convert_to_usd(ledger.timed, settings))


def approx_active_vendors(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate active vendors per company, month and trailing year from stored monthly sketches."""
    ledger = EnrichedLedger(spark, folder, settings)
    sketch_table = estimates.VendorSketchTable(spark, create_scratch_folder(spark))
    sketch_table.add("export", ledger.dated)
    return sketch_table.active_vendors()


def approx_heavy_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heavy hitters: vendors that account for at least 0.5 percent of all invoices."""
    return estimates.heavy_vendors(Ledger(spark, folder).invoices)
