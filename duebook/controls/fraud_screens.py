"""Screens for fictitious invoices. They flag vendors for audit review and do not prove fraud.

Voided invoices are excluded.
"""

import math

from pyspark.sql import DataFrame

from duebook.enrichment.rules import NOT_VOIDED
from duebook.functions.expressions import derive, literal, aliased_columns
from duebook.functions.money import total

DORMANT_DAYS = 180

# Benford's law: the expected frequency of each leading digit in naturally occurring amounts.
BENFORD_PROBABILITIES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}


def first_digit_deviations(invoices: DataFrame, min_amounts: int = 50) -> DataFrame:
    """Measure how far each vendor's first-digit distribution deviates from Benford's law.

    ``mean_deviation`` is the mean absolute deviation between the nine observed and expected
    proportions (Nigrini, "Benford's Law", 2012). Each distinct amount of 10 or more counts once, so
    fixed monthly charges do not skew the result. Vendors with a narrow price range can be false
    positives.
    """
    proportion_exprs = [
        f"count_if(digit = {digit}) / count(*)" for digit in BENFORD_PROBABILITIES
    ]
    deviation_exprs = [
        f"{observed} - {literal(expected)}"
        for observed, expected in zip(
            proportion_exprs, BENFORD_PROBABILITIES.values(), strict=True
        )
    ]
    metric_columns = aliased_columns(
        mean_deviation="aggregate(excess, 0D, (gaps, gap) -> gaps + abs(gap)) / size(excess)",
        overused_digit="int(array_position(excess, array_max(excess)))",
        overuse="array_max(excess)",
    )
    return (
        invoices.where(
            f"vendor_num IS NOT NULL AND invoice_amount >= 10 AND {NOT_VOIDED}"
        )
        .select("vendor_num", "invoice_amount")
        .distinct()
        .transform(derive, digit="int(left(bigint(invoice_amount), 1))")
        .groupBy("vendor_num")
        .agg(
            *aliased_columns(
                amount_count="count(*)", excess=f"array({', '.join(deviation_exprs)})"
            )
        )
        .where(f"amount_count >= {min_amounts}")
        .select("vendor_num", "amount_count", *metric_columns)
    )


def reactivated_vendors(
    invoices: DataFrame, dormant_days: int = DORMANT_DAYS
) -> DataFrame:
    """Find the dates on which vendors resumed billing after more than ``dormant_days`` inactive.

    Misusing a dormant vendor record is easier than creating a new one. The window runs over one row
    per vendor and day, so high-volume vendors do not cause skew. Requires parsed dates and USD
    amounts.
    """
    previous_date_expr = (
        "lag(posting_date) OVER (PARTITION BY vendor_num ORDER BY posting_date)"
    )
    return (
        invoices.where(NOT_VOIDED)
        .dropna(subset=["vendor_num", "posting_date"])
        .groupBy("vendor_num", "posting_date")
        .agg(
            *aliased_columns(
                invoice_count="count(*)", spend_usd=total("invoice_amount_usd")
            )
        )
        .transform(derive, silent_days=f"datediff(posting_date, {previous_date_expr})")
        .where(f"silent_days > {dormant_days}")
    )
