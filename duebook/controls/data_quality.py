"""Data quality checks on the export. They report issues without failing or dropping rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from duebook.enrichment.rules import HAS_BALANCE, IS_PAID
from duebook.functions.dates import parse_date
from duebook.functions.expressions import (
    derive,
    identifier,
    literal,
    aliased_columns,
    nth,
    is_in,
)
from duebook.functions.text import has_content
from duebook.schema import DATE_COLUMNS
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sizing import repartition_if_small

# Predicates that detect a source status or flag inconsistent with the invoice's amounts and dates.
CONSISTENCY_CHECKS = {
    "open_but_overdue": "status = 'Open' AND is_overdue",
    "marked_overdue_wrongly": "status = 'Overdue' AND NOT is_overdue",
    "paid_with_balance": f"{IS_PAID} AND {HAS_BALANCE}",
    "paid_without_date": f"{IS_PAID} AND payment_date IS NULL",
    "overpaid": "amount_paid > 0 AND amount_paid > invoice_amount",
    "capture_claimed_wrongly": "discount_captured AND NOT discount_captured_calc",
    "capture_denied_wrongly": "NOT discount_captured AND discount_captured_calc",
}


def unknown_currencies(
    invoices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The currency codes that have no reporting rate, and are therefore converted at 1."""
    return (
        invoices.where(f"NOT {is_in('currency', settings.rates)}")
        .groupBy("currency")
        .agg(*aliased_columns(invoice_count="count(*)"))
    )


def row_fingerprint(columns: Iterable[str]) -> list[Column]:
    """Build a 128-bit row hash (``high``, ``low``) to compare rows without shuffling all columns.

    ``xxhash64`` skips nulls, so a null indicator is hashed along with each column.
    """
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in map(identifier, columns)
    )
    return aliased_columns(
        high=f"xxhash64(1, {hash_inputs})", low=f"xxhash64(2, {hash_inputs})"
    )


def duplicate_invoice_numbers(invoices: DataFrame) -> DataFrame:
    """Find duplicate invoice numbers, including null. ``distinct_rows`` is 1 for exact duplicates."""
    return (
        invoices.groupBy("invoice_num", *row_fingerprint(invoices.columns))
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy("invoice_num")
        .agg(*aliased_columns(occurrences="sum(copies)", distinct_rows="count(*)"))
        .where("occurrences > 1")
    )


def source_flag_audit(enriched: DataFrame) -> DataFrame:
    """Return one row for each consistency check that an invoice row fails."""
    finding_exprs = [
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in CONSISTENCY_CHECKS.items()
    ]
    return enriched.selectExpr(
        "invoice_num",
        "status",
        f"explode(array({', '.join(finding_exprs)})) AS finding",
    ).where("finding IS NOT NULL")


def column_profile(
    invoices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each raw export column with exact null, distinct, blank and invalid date counts.

    The table is scanned once. Value counts are aggregated first, so each distinct value is checked
    only once.
    """
    column_names = invoices.columns
    string_columns = [
        name for name, sql_type in invoices.dtypes if sql_type == "string"
    ]
    string_casts = ", ".join(f"string({identifier(name)})" for name in column_names)
    value_counts = (
        repartition_if_small(invoices)
        .selectExpr(f"posexplode(array({string_casts})) AS (position, value)")
        .groupBy("position", "value")
        .agg(*aliased_columns(occurrences="count(*)"))
    )
    zero_counts = invoices.sparkSession.sql(
        f"SELECT explode(sequence(0, {len(column_names) - 1})) AS position, 0L AS occurrences"
    )

    def count_where(condition: str) -> str:
        return f"sum(IF({condition}, occurrences, 0))"

    is_string = is_in("column_name", string_columns)
    is_date = is_in("column_name", DATE_COLUMNS)
    parsed_date_expr = parse_date("value", settings.date_format)
    is_invalid_date = f"{is_date} AND value IS NOT NULL AND {parsed_date_expr} IS NULL"
    is_blank = f"NOT {has_content('value')}"
    aggregations = aliased_columns(
        null_count=count_where("value IS NULL"),
        distinct_count="count(value)",
        blank_count=f"IF({is_string}, {count_where(is_blank)}, NULL)",
        max_length=f"IF({is_string}, max(length(value)), NULL)",
        bad_date_count=f"IF({is_date}, {count_where(is_invalid_date)}, NULL)",
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .transform(derive, column_name=nth("position + 1", column_names))
        .groupBy("column_name")
        .agg(*aggregations)
    )
