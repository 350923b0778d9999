"""Queries that run the models against a ledger folder.

Supervised models are trained on invoices posted before the last six months and score the later
ones. Results include the actual outcome alongside each prediction so that the model can be
evaluated.
"""

from pyspark.sql import DataFrame, SparkSession

from duebook.enrichment.ledger import EnrichedLedger
from duebook.enrichment.rules import IS_HELD, add_payment_timing
from duebook.functions.expressions import null_safe_flag, literal, aliased_columns
from duebook.models import anomalies, segments
from duebook.models.expense_coding import ExpenseTypeModel
from duebook.models.payment_behaviour import (
    DAYS_TO_PAY,
    PAID_LATE,
    HoldRiskModel,
    LatePaymentModel,
    PaymentDateModel,
)
from duebook.models.volume_forecast import forecast_invoice_volume
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.scratch import create_scratch_folder

HELD_OUT_MONTHS = 6


def _in_training_period(settings: Settings) -> str:
    return f"(posting_date <= {literal(settings.month_end(-HELD_OUT_MONTHS))})"


def _split_train_test(ledger: EnrichedLedger) -> tuple[DataFrame, DataFrame]:
    invoices = ledger.converted
    is_train = _in_training_period(ledger.settings)
    return invoices.where(is_train), invoices.where(f"NOT {is_train}")


def late_payment_risk(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the probability of late payment for each invoice in the holdout period."""
    train, test = _split_train_test(EnrichedLedger(spark, folder, settings))
    scored = LatePaymentModel(create_scratch_folder(spark)).fit(train).score(test)
    return scored.select(
        "invoice_num",
        "vendor_num",
        *aliased_columns(paid_late=PAID_LATE),
        "late_probability",
    )


def payment_date_prediction(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the days to pay and payment date for each invoice in the holdout period."""
    train, test = _split_train_test(EnrichedLedger(spark, folder, settings))
    scored = PaymentDateModel(create_scratch_folder(spark)).fit(train).score(test)
    return scored.select(
        "invoice_num",
        "posting_date",
        *aliased_columns(actual_days=DAYS_TO_PAY),
        "predicted_days",
        "predicted_payment_date",
    )


def invoice_hold_risk(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the risk of being blocked or sent to review for each invoice in the holdout period."""
    train, test = _split_train_test(EnrichedLedger(spark, folder, settings))
    scored = HoldRiskModel(create_scratch_folder(spark)).fit(train).score(test)
    return scored.select(
        "invoice_num", "vendor_num", *aliased_columns(is_held=IS_HELD), "hold_score"
    )


def expense_type_suggestion(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest an expense type for each invoice that is in the holdout period, undated or uncoded."""
    invoices = EnrichedLedger(spark, folder, settings).dated
    is_train = null_safe_flag(
        f"{_in_training_period(settings)} AND expense_type IS NOT NULL"
    )
    model = ExpenseTypeModel(create_scratch_folder(spark)).fit(invoices.where(is_train))
    return model.score(invoices.where(f"NOT {is_train}")).select(
        "invoice_num",
        "vendor_num",
        "expense_type",
        "suggested_expense_type",
        "confidence",
    )


def vendor_segments(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster vendors into five segments by volume, invoice size, late share and overdue share."""
    ledger = EnrichedLedger(spark, folder, settings)
    return segments.vendor_segments(add_payment_timing(ledger.aged))


def invoice_volume_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each company's daily invoice count for the snapshot month, using only earlier data."""
    ledger = EnrichedLedger(spark, folder, settings)
    last_day = settings.month_end()
    return forecast_invoice_volume(ledger.dated, last_day.replace(day=1), last_day.day)


def invoice_anomaly_scores(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each invoice's anomaly score relative to its vendor, and the top contributing feature."""
    ledger = EnrichedLedger(spark, folder, settings)
    return anomalies.score_anomalies(ledger.converted)
