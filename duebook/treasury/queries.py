"""Treasury query entry points that read from a ledger folder."""

from pyspark.sql import DataFrame, SparkSession

from duebook.enrichment.ledger import EnrichedLedger
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.ledger import Ledger
from duebook.treasury import balances, bank, cash, exchange, lump_sums


def payment_reconciliation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return invoice numbers with discrepancies between the invoice export and bank payments."""
    ledger = Ledger(spark, folder)
    return bank.payment_reconciliation(
        ledger.invoices, ledger.payments, settings.snapshot
    )


def double_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoices that the bank paid twice, with the recoverable amount."""
    ledger = Ledger(spark, folder)
    return bank.double_payments(ledger.invoices, ledger.payments)


def apply_unassigned_payments(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate payments without an invoice number to each vendor's oldest open invoices (FIFO)."""
    ledger = EnrichedLedger(spark, folder, settings)
    return bank.apply_unassigned_payments(
        ledger.dated, ledger.payments, settings.snapshot
    )


def match_lump_payments(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match lump-sum payments to open invoices by remittance note and amount."""
    ledger = EnrichedLedger(spark, folder, settings)
    return lump_sums.match_lump_payments(ledger.dated, ledger.payments)


def cash_requirements(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast weekly cash requirements per company and currency."""
    ledger = EnrichedLedger(spark, folder, settings)
    return cash.cash_requirements(ledger.dated, settings.snapshot)


def open_order_commitments(spark: SparkSession, folder: str) -> DataFrame:
    """Return approved but unbilled purchase order amounts per company and currency."""
    ledger = Ledger(spark, folder)
    return cash.open_order_commitments(ledger.invoices, ledger.purchase_orders)


def discount_opportunities(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the early-payment discounts that are still available."""
    ledger = EnrichedLedger(spark, folder, settings)
    return cash.discount_opportunities(ledger.assessed, settings.snapshot)


def payment_run_proposal(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select overdue invoices to pay, with a budget of 25% of each company's overdue balance."""
    ledger = EnrichedLedger(spark, folder, settings)
    return cash.payment_run_proposal(ledger.aged, settings.snapshot)


def time_to_pay_curve(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the fraction of invoices still unpaid, by payment terms and days elapsed."""
    ledger = EnrichedLedger(spark, folder, settings)
    return cash.time_to_pay_curve(ledger.dated, settings.snapshot)


def month_end_aging_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the aging of unpaid balances at each of the last 18 month ends."""
    ledger = EnrichedLedger(spark, folder, settings)
    return balances.month_end_aging_history(ledger.converted, settings.snapshot)


def payables_rollforward(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return opening and closing payables per company for each of the last 18 months."""
    ledger = EnrichedLedger(spark, folder, settings)
    return balances.payables_rollforward(ledger.converted, settings.snapshot)


def month_end_accruals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return billed but unposted invoices per company at each of the last 18 month ends."""
    ledger = EnrichedLedger(spark, folder, settings)
    return balances.month_end_accruals(ledger.converted, settings.snapshot)


def vendor_credit_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return vendor credit balances and the amounts that can be offset against open invoices."""
    return balances.vendor_credit_balances(Ledger(spark, folder).invoices)


def fx_revaluation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the unrealised FX loss on unpaid balances per company and currency."""
    ledger = EnrichedLedger(spark, folder, settings)
    return exchange.fx_revaluation(ledger.dated, ledger.market_rates, settings.snapshot)


def realised_fx_results(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the realised FX loss between posting and payment per company, currency and month."""
    ledger = EnrichedLedger(spark, folder, settings)
    return exchange.realised_fx_results(ledger.dated, ledger.market_rates)
