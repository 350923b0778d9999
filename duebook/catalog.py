"""Registry of queries, streams and models, keyed by their CLI names."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duebook.changes import queries as changes
from duebook.controls import queries as controls
from duebook.enrichment import queries as enrichment
from duebook.models import queries as models
from duebook.models.expense_coding import ExpenseTypeModel
from duebook.models.payment_behaviour import (
    HoldRiskModel,
    LatePaymentModel,
    PaymentDateModel,
)
from duebook.plans import queries as plans
from duebook.reports import queries as reports
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.ledger import Ledger
from duebook.streaming.bank_outflow import BankOutflowStream
from duebook.streaming.duplicate_alerts import DuplicateAlertStream
from duebook.streaming.invoices import EnrichmentStream, UpsertStream
from duebook.streaming.payment_confirmation import PaymentConfirmationStream
from duebook.streaming.stalled_alerts import StalledAlertStream
from duebook.streaming.totals import DailyActivityStream, OverdueExposureStream
from duebook.treasury import queries as treasury

# The public functions of every package's ``queries`` module.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (enrichment, reports, controls, treasury, changes, models, plans)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "enrichment": EnrichmentStream,
    "upserts": UpsertStream,
    "overdue-exposure": OverdueExposureStream,
    "daily-activity": DailyActivityStream,
    "duplicate-alerts": DuplicateAlertStream,
    "stalled-alerts": StalledAlertStream,
    "payment-confirmation": PaymentConfirmationStream,
    "bank-outflow": BankOutflowStream,
}

MODELS = {
    "late-payment": LatePaymentModel,
    "payment-date": PaymentDateModel,
    "hold-risk": HoldRiskModel,
    "expense-type": ExpenseTypeModel,
}


def run_query(
    name: str, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate the ledger's schemas and run the named query, passing settings if it takes them."""
    Ledger(spark, folder).check_layouts()
    query = QUERIES[name]
    if "settings" in inspect.signature(query).parameters:
        return query(spark, folder, settings)
    return query(spark, folder)
