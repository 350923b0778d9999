"""Cash planning and payment scheduling. Each function takes invoices enriched at the same snapshot."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, expr, product

from duebook.enrichment.rules import IS_HELD, IS_PAID, IS_UNSETTLED, NOT_VOIDED
from duebook.functions.expressions import (
    derive,
    null_safe_flag,
    literal,
    aliased_columns,
)
from duebook.functions.money import cast_to_total, to_usd, total
from duebook.functions.text import strip
from duebook.operators.budget import select_within_budget
from duebook.operators.grouping import SkewAwareGrouping
from duebook.operators.ordered import sort_evenly
from duebook.settings import REPORTING_DATE
from duebook.sources.scratch import reusable
from duebook.treasury.documents import deduplicate_billing_documents

PAYMENT_RUN_SHARE = Fraction(1, 4)


def cash_requirements(
    invoices: DataFrame, snapshot: date = REPORTING_DATE
) -> DataFrame:
    """Return the balances due per company, currency and upcoming week, in the invoice currency.

    Week 0 covers everything already due. Invoices without a due date have a null week, ordered
    last. Held invoices are reported separately and excluded from the running total.
    """
    days_until_due = f"datediff(due_date, {literal(snapshot)})"
    aggregations = aliased_columns(
        invoice_count="count(*)",
        payable_amount=total("invoice_amount - amount_paid", where=f"NOT {IS_HELD}"),
        held_amount=total("invoice_amount - amount_paid", where=IS_HELD),
    )
    week_window = "PARTITION BY company_code, currency ORDER BY week_no NULLS LAST"
    return (
        invoices.where(IS_UNSETTLED)
        .transform(
            derive,
            week_no=f"IF({days_until_due} <= 0, 0, int(({days_until_due} + 6) div 7))",
        )
        .groupBy("company_code", "currency", "week_no")
        .agg(*aggregations)
        .transform(
            derive,
            cumulative_payable=cast_to_total(
                f"sum(payable_amount) OVER ({week_window})"
            ),
        )
    )


def open_order_commitments(
    invoices: DataFrame, purchase_orders: DataFrame
) -> DataFrame:
    """Return unbilled purchase order amounts per company and currency.

    These are future cash outflows in addition to unpaid invoices. Only deduplicated invoices that
    match an order's vendor and currency reduce its remaining amount. An order without a limit is
    counted but adds no amount.
    """
    join_keys = ["po_number", "vendor_num", "currency"]
    billed_totals = (
        derive(deduplicate_billing_documents(invoices), po_number=strip("po_number"))
        .groupBy(*join_keys)
        .agg(*aliased_columns(billed="sum(invoice_amount)"))
    )
    aggregations = aliased_columns(
        open_orders="count(remaining)",
        unbilled_orders="count_if(remaining IS NOT NULL AND billed IS NULL)",
        unlimited_orders="count_if(remaining IS NULL)",
        open_amount=total("remaining"),
        oldest_order_date="min(order_date)",
    )
    return (
        purchase_orders.join(billed_totals, join_keys, "left")
        .transform(derive, remaining="order_amount - coalesce(billed, 0)")
        .where("remaining > 0 OR remaining IS NULL")
        .groupBy("company_code", "currency")
        .agg(*aggregations)
    )


def discount_opportunities(
    enriched: DataFrame, snapshot: date = REPORTING_DATE
) -> DataFrame:
    """Return unpaid invoices still eligible for a discount, earliest deadline first."""
    output_columns = aliased_columns(
        days_left=f"datediff(discount_due_date, {literal(snapshot)})",
        discount_usd=to_usd("discount_amount", "fx_rate_used"),
        balance_usd="outstanding_amount_usd",
        is_held=IS_HELD,
    )
    sort_keys = "days_left", desc("discount_usd"), asc_nulls_last("invoice_num")
    return (
        enriched.where(
            f"{IS_UNSETTLED} AND NOT {null_safe_flag(IS_PAID)} AND is_discount_eligible"
        )
        .select("invoice_num", "vendor_name", "discount_due_date", *output_columns)
        .where("days_left >= 0")
        .transform(reusable)
        .transform(sort_evenly, *sort_keys)
    )


def payment_run_proposal(
    enriched: DataFrame,
    snapshot: date = REPORTING_DATE,
    budget_share: Fraction = PAYMENT_RUN_SHARE,
) -> DataFrame:
    """Select each company's overdue invoices to pay, within ``budget_share`` of the eligible total.

    Invoices are considered in due date order, and each is paid in full or skipped. Held invoices
    are excluded, as are duplicate invoice numbers, which could otherwise be paid twice.
    """
    is_payable = (
        f"outstanding_amount_usd > 0 AND due_date < {literal(snapshot)}"
        f" AND {NOT_VOIDED} AND NOT {IS_HELD} AND NOT {null_safe_flag(IS_PAID)}"
    )
    bill_struct = f"IF({is_payable}, struct(company_code, due_date, outstanding_amount_usd AS cost), NULL)"
    candidates = reusable(
        enriched.where("invoice_num IS NOT NULL")
        .select("invoice_num", *aliased_columns(bill=bill_struct))
        .groupBy("invoice_num")
        .agg(*aliased_columns(bill="IF(count(*) = 1, any_value(bill), NULL)"))
        .where("bill IS NOT NULL")
        .select("invoice_num", "bill.*")
    )
    by_company = SkewAwareGrouping.measure(candidates, "company_code")
    budget = cast_to_total(
        f"(owed * {100 * budget_share.numerator} div {budget_share.denominator}) * 0.01"
    )
    with_budget = derive(
        by_company.with_aggregates(candidates, owed="sum(cost)"), budget=budget
    )
    proposal = select_within_budget(
        with_budget.drop("owed"), by_company, ["due_date", "invoice_num"]
    )
    return proposal.selectExpr(
        "invoice_num",
        "company_code",
        "due_date",
        "cost AS balance_usd",
        "is_selected",
        "budget_left AS budget_left_usd",
    )


def time_to_pay_curve(
    invoices: DataFrame, snapshot: date = REPORTING_DATE
) -> DataFrame:
    """Return the Kaplan-Meier estimate of the unpaid share by payment terms and days since posting.

    Unlike an average over paid invoices, this includes unpaid invoices as right-censored
    observations. The window functions run on pre-aggregated data, with one row per duration.
    """
    snapshot_sql = literal(snapshot)
    is_settled = null_safe_flag(f"{IS_PAID} AND payment_date <= {snapshot_sql}")
    is_paid_without_date = null_safe_flag(f"{IS_PAID} AND payment_date IS NULL")
    duration = f"greatest(datediff(IF({is_settled}, payment_date, {snapshot_sql}), posting_date), 0)"
    at_risk_window = "PARTITION BY payment_terms ORDER BY duration_days DESC"
    survival_probability = product(expr("1 - settled_count / at_risk")).over(
        Window.partitionBy("payment_terms").orderBy("duration_days")
    )
    return (
        invoices.where(
            f"posting_date <= {snapshot_sql} AND {NOT_VOIDED} AND NOT {is_paid_without_date}"
        )
        .groupBy("payment_terms", *aliased_columns(duration_days=duration))
        .agg(
            *aliased_columns(
                invoices="count(*)", settled_count=f"count_if({is_settled})"
            )
        )
        .transform(derive, at_risk=f"sum(invoices) OVER ({at_risk_window})")
        .where("settled_count > 0")
        .select("payment_terms", "duration_days", "at_risk", "settled_count")
        .withColumn("unpaid_share", survival_probability)
    )
