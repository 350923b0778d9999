"""Query entry points that run the controls against a ledger folder."""

from pyspark.sql import DataFrame, SparkSession

from duebook.controls import (
    amounts,
    audit_sample,
    data_quality,
    duplicate_invoices,
    fraud_screens,
    policy,
    recurring,
    vendor_records,
)
from duebook.enrichment.ledger import EnrichedLedger
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.ledger import Ledger


def unknown_currencies(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find currency codes that have no reporting rate."""
    return data_quality.unknown_currencies(Ledger(spark, folder).invoices, settings)


def duplicate_invoice_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice numbers that occur more than once."""
    return data_quality.duplicate_invoice_numbers(Ledger(spark, folder).invoices)


def invoice_column_profile(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each column of the invoice export for null, blank and unparsable values."""
    return data_quality.column_profile(Ledger(spark, folder).invoices, settings)


def source_flag_audit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find source statuses and discount flags that are inconsistent with the invoice data."""
    ledger = EnrichedLedger(spark, folder, settings)
    return data_quality.source_flag_audit(ledger.assessed)


def repeat_invoices_30_days(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find invoices whose vendor billed the same amount in the preceding 30 days."""
    ledger = EnrichedLedger(spark, folder, settings)
    return duplicate_invoices.repeat_invoices(ledger.dated)


def near_duplicate_references(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find likely duplicate invoice pairs with near-identical references."""
    ledger = EnrichedLedger(spark, folder, settings)
    return duplicate_invoices.near_duplicate_references(ledger.dated)


def duplicate_invoice_cases(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group suspected duplicate invoices into recovery cases."""
    ledger = EnrichedLedger(spark, folder, settings)
    return duplicate_invoices.duplicate_invoice_cases(ledger.dated)


def invoice_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices whose amount is a high outlier for their vendor."""
    return amounts.invoice_amount_outliers(Ledger(spark, folder).invoices)


def po_billing_check(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate each PO-backed invoice against its purchase order."""
    ledger = EnrichedLedger(spark, folder, settings)
    return amounts.po_billing_check(ledger.dated, ledger.purchase_orders)


def after_the_fact_orders(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how often each cost center raises a purchase order after the invoice date."""
    ledger = EnrichedLedger(spark, folder, settings)
    return policy.after_the_fact_orders(ledger.converted, ledger.purchase_orders)


def split_invoices(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find same-day invoices from one vendor that reach the approval limit only when combined."""
    ledger = EnrichedLedger(spark, folder, settings)
    return policy.split_invoices(ledger.converted)


def shortened_payment_terms(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find vendors with invoices due earlier than their agreed payment terms."""
    ledger = EnrichedLedger(spark, folder, settings)
    return policy.shortened_payment_terms(ledger.converted, ledger.vendors)


def first_digit_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far each high-volume vendor's amounts deviate from Benford's law."""
    return fraud_screens.first_digit_deviations(Ledger(spark, folder).invoices)


def reactivated_vendors(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find vendors that resumed billing after more than six months of inactivity."""
    ledger = EnrichedLedger(spark, folder, settings)
    return fraud_screens.reactivated_vendors(ledger.converted)


def recurring_charges(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List fixed monthly charges, showing which are active and which were double-billed."""
    ledger = EnrichedLedger(spark, folder, settings)
    return recurring.recurring_charges(ledger.enriched, settings.snapshot)


def invoice_audit_sample(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Draw a 200-point audit sample per company using monetary unit sampling."""
    return audit_sample.monetary_unit_sample(
        EnrichedLedger(spark, folder, settings).converted
    )


def vendor_master_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find vendor numbers that are unknown or inactive, have multiple names or share a name."""
    ledger = Ledger(spark, folder)
    return vendor_records.vendor_master_audit(ledger.invoices, ledger.vendors)


def duplicate_vendor_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vendor records by shared tax IDs and bank accounts."""
    return vendor_records.duplicate_vendor_clusters(Ledger(spark, folder).vendors)


def similar_vendor_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of vendor records with near-identical names."""
    return vendor_records.similar_vendor_names(Ledger(spark, folder).vendors)
