"""Query entry points that enrich a ledger folder's invoices. Each returns one row per input row."""

from pyspark.sql import DataFrame, SparkSession

from duebook.enrichment import rules
from duebook.enrichment.duplicate_risk import flag_duplicate_risk
from duebook.enrichment.ledger import EnrichedLedger
from duebook.schema import DATE_COLUMNS, INVOICE_SCHEMA
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.ledger import Ledger


def enrich_invoices(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the invoices with all 30 derived columns."""
    return EnrichedLedger(spark, folder, settings).enriched


def clean_dates(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the five parsed date columns and the posting month columns."""
    ledger = EnrichedLedger(spark, folder, settings)
    return rules.add_posting_calendar(ledger.dated.select("invoice_num", *DATE_COLUMNS))


def fx_conversion(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the original amounts, the exchange rate used and the USD amounts."""
    invoices = Ledger(spark, folder).invoices
    amounts = invoices.select(
        "invoice_num", "currency", "invoice_amount", "amount_paid"
    )
    return rules.convert_to_usd(amounts, settings)


def payment_timing(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the days to pay and whether payment was made after the due date."""
    ledger = EnrichedLedger(spark, folder, settings)
    return ledger.timed.select(
        "invoice_num", "status", "days_to_pay", "late_payment_flag"
    )


def overdue_aging(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the balance, overdue status, aging bucket and days open as of the snapshot date."""
    ledger = EnrichedLedger(spark, folder, settings)
    return ledger.aged.select(
        "invoice_num",
        "outstanding_amount",
        "outstanding_amount_usd",
        "is_overdue",
        "days_past_due",
        "aging_bucket",
        "days_open_as_of_snapshot",
    )


def discount_outcome(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return whether an early-payment discount was offered, captured or missed, and its value."""
    ledger = EnrichedLedger(spark, folder, settings)
    return rules.assess_discounts(ledger.converted, settings).select(
        "invoice_num",
        "is_discount_eligible",
        "discount_captured_calc",
        "discount_missed_calc",
        "missed_discount_flag",
        "captured_discount_value",
        "missed_discount_value",
    )


def po_match(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each invoice references a purchase order and matched without a hold."""
    invoices = Ledger(spark, folder).invoices
    return rules.add_order_match(invoices.select("invoice_num", "po_number", "status"))


def duplicate_risk(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag invoices that repeat the amount of their vendor's previous invoice within 30 days."""
    ledger = EnrichedLedger(spark, folder, settings)
    # Columns after invoice_amount only break ties between rows that are identical in this output.
    comparison_columns = list(INVOICE_SCHEMA)[
        : list(INVOICE_SCHEMA).index("invoice_amount") + 1
    ]
    return flag_duplicate_risk(ledger.dated.selectExpr(*comparison_columns)).select(
        "invoice_num",
        "vendor_num",
        "posting_date",
        "invoice_amount",
        "duplicate_risk_flag",
    )


def exception_classification(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each invoice's stalled flags, issue type and urgency level."""
    ledger = EnrichedLedger(spark, folder, settings)
    return ledger.enriched.select(
        "invoice_num",
        "blocked_over_30_days",
        "in_review_over_15_days",
        "is_exception",
        "issue_type",
        "urgency_level",
        "urgency_sort",
    )
