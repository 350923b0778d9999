"""Query entry points that run the change feed analyses on a ledger folder."""

from pyspark.sql import DataFrame, SparkSession

from duebook.changes import history
from duebook.enrichment.ledger import EnrichedLedger
from duebook.enrichment.rules import parse_dates
from duebook.settings import DEFAULT_SETTINGS, FOLLOW_UP_MONTHS, Settings
from duebook.sources.ledger import Ledger
from duebook.sources.scratch import create_scratch_folder


def invoice_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the table of invoice versions and their validity periods."""
    return history.write_version_history(
        Ledger(spark, folder).changes, create_scratch_folder(spark)
    )


def status_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Report how long invoices stay in each status."""
    return history.status_dwell_times(Ledger(spark, folder).changes)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report status transition counts and the average time before each transition."""
    return history.status_transitions(Ledger(spark, folder).changes)


def aging_migration(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the state of each aging bucket's balances two months after the snapshot."""
    ledger = EnrichedLedger(spark, folder, settings)
    changes = parse_dates(ledger.changes, settings)
    return history.aging_migration(
        ledger.aged, changes, settings.month_end(FOLLOW_UP_MONTHS)
    )
