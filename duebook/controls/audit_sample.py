"""Monetary unit sampling for invoice audits, where every cent has equal selection probability."""

from fractions import Fraction

from pyspark.sql import DataFrame

from duebook.enrichment.rules import NOT_VOIDED
from duebook.functions.expressions import aliased_columns
from duebook.functions.money import cast_to_total
from duebook.operators.grouping import SkewAwareGrouping
from duebook.operators.ordered import OrderedGroups
from duebook.sources.scratch import reusable


def monetary_unit_sample(
    invoices: DataFrame, points: int = 200, start: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Sample invoices at ``points`` evenly spaced positions in each company's cumulative spend.

    Spend is accumulated in invoice number order, and ``start`` is the first point's offset as a
    fraction of the sampling interval. The sample is therefore deterministic and includes every
    invoice at least as large as the interval. ``hits`` counts the points within an invoice.

    Duplicate invoice numbers count once, using the largest amount. Voided rows and rows without a
    positive amount are excluded. Requires USD amounts.
    """
    if points < 1 or not 0 < start <= 1:
        raise ValueError(
            "A sample needs at least one point, and a start above 0 and up to 1."
        )
    population = reusable(
        invoices.where(
            f"invoice_num IS NOT NULL AND invoice_amount_usd > 0 AND {NOT_VOIDED}"
        )
        .groupBy("company_code", "invoice_num")
        .agg(*aliased_columns(amount_usd="max(invoice_amount_usd)"))
    )

    def count_points_up_to(amount_expr: str) -> str:
        scale = start.denominator
        offset = start.denominator - start.numerator
        numerator_expr = (
            f"({amount_expr}) * {points * scale} + population_usd * {offset}"
        )
        return f"({numerator_expr}) div (population_usd * {scale})"

    hits_expr = f"{count_points_up_to('cumulative_usd')} - {count_points_up_to('cumulative_usd - amount_usd')}"
    return (
        OrderedGroups.of(
            population,
            SkewAwareGrouping.measure(population, "company_code"),
            "invoice_num",
        )
        .with_running_sums(cumulative="amount_usd")
        .with_group_sums(population="amount_usd")
        .derive(
            cumulative_usd=cast_to_total("cumulative"),
            population_usd=cast_to_total("population"),
        )
        .derive(hits=f"int({hits_expr})")
        .rows.where("hits > 0")
        .select(*population.columns, "hits", "cumulative_usd", "population_usd")
    )
