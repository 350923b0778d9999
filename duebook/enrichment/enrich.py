"""Pipeline that applies the enrichment rules to invoices."""

from pyspark.sql import DataFrame

from duebook.enrichment import rules
from duebook.enrichment.duplicate_risk import flag_duplicate_risk
from duebook.enrichment.exceptions import classify_exceptions
from duebook.functions.expressions import identifier
from duebook.schema import DERIVED_SCHEMA, require_columns
from duebook.settings import DEFAULT_SETTINGS, Settings


def enrich_invoices(
    invoices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every input row, with its dates parsed and the 30 derived columns appended.

    Extra columns pass through, and duplicate rows are neither dropped nor multiplied. The duplicate
    check is the only shuffle, so it runs first to avoid shuffling the derived columns.

    Raises:
        ValueError: If required columns are missing.
    """
    require_columns(invoices.columns)
    return recompute_derived_columns(
        flag_duplicate_risk(rules.parse_dates(invoices, settings)), settings
    )


def enrich_rows(
    invoices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add all derived columns except the duplicate flag and its dependent exception columns.

    This requires no shuffle and supports streaming DataFrames.
    """
    return (
        rules.parse_dates(invoices, settings)
        .transform(rules.convert_to_usd, settings)
        .transform(rules.age_balances, settings)
        .transform(rules.assess_discounts, settings)
        .transform(rules.flag_stalled, settings)
        .transform(rules.add_payment_timing)
        .transform(rules.add_order_match)
        .transform(rules.add_posting_calendar)
    )


def recompute_derived_columns(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Recompute derived columns, without a shuffle, for rows that already have the duplicate flag.

    The flag is independent of the snapshot date and exchange rates, so this can apply new settings
    to previously enriched invoices.
    """
    passthrough_columns = [
        name for name in invoices.columns if name not in DERIVED_SCHEMA
    ]
    enriched = classify_exceptions(enrich_rows(invoices, settings))
    return enriched.selectExpr(*map(identifier, passthrough_columns), *DERIVED_SCHEMA)
