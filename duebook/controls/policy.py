"""Purchasing policy compliance checks.

Each check expects invoices with parsed dates and USD amounts, and excludes Voided invoices.
"""

from pyspark.sql import DataFrame

from duebook.enrichment.rules import NOT_VOIDED
from duebook.functions.expressions import derive, literal, aliased_columns
from duebook.functions.money import total
from duebook.functions.ratios import mean, percentage
from duebook.functions.text import has_content, strip
from duebook.operators.grouping import join_lookup

APPROVAL_LIMIT_USD = 10_000

_NET_DAYS_PATTERN = literal(r"(?i)\bnet *([0-9]{1,4})\b")


def split_invoices(
    invoices: DataFrame, limit_usd: int = APPROVAL_LIMIT_USD
) -> DataFrame:
    """Find invoices under the approval limit whose total per vendor, company and day reaches it.

    Splitting a purchase this way bypasses senior approval. A duplicated invoice number is counted
    once, using its largest amount below the limit.
    """
    group_keys = ["vendor_num", "company_code", "invoice_date"]
    is_below_limit = (
        f"invoice_amount_usd > 0 AND invoice_amount_usd < {literal(limit_usd)}"
    )
    aggregations = aliased_columns(
        invoice_count="count(*)",
        total_usd=total("amount"),
        largest_usd="max(amount)",
        first_invoice_num="min(invoice_num)",
        last_invoice_num="max(invoice_num)",
    )
    return (
        invoices.where(f"{is_below_limit} AND {NOT_VOIDED}")
        .dropna(subset=["vendor_num", "invoice_date", "invoice_num"])
        .groupBy(*group_keys, "invoice_num")
        .agg(*aliased_columns(amount="max(invoice_amount_usd)"))
        .groupBy(*group_keys)
        .agg(*aggregations)
        .where(f"total_usd >= {literal(limit_usd)}")
    )


def after_the_fact_orders(invoices: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Summarize invoices that predate their purchase order, by company and cost center.

    These orders provide no real approval, since the money was spent before they were raised. Only
    invoices with a date and a matching, dated purchase order are checked.
    """
    po_invoices = derive(
        invoices.where(
            f"{NOT_VOIDED} AND {has_content('po_number')} AND invoice_date IS NOT NULL"
        ),
        po_number=strip("po_number"),
    )
    orders = purchase_orders.select("po_number", "order_date").dropna()
    is_late = "order_date > invoice_date"
    aggregations = aliased_columns(
        checked_invoices="count(*)",
        after_the_fact=f"count_if({is_late})",
        after_the_fact_pct=percentage(f"count_if({is_late})", "count(*)"),
        after_the_fact_usd=total("invoice_amount_usd", where=is_late),
        avg_days_late=mean(f"IF({is_late}, datediff(order_date, invoice_date), NULL)"),
    )
    matched_invoices = join_lookup(po_invoices, orders, ["po_number"])
    return matched_invoices.groupBy("company_code", "cost_center").agg(*aggregations)


def shortened_payment_terms(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Find vendors with invoices due sooner after posting than the vendor master terms allow.

    ``usd_days_lost`` is the sum of each such invoice's USD amount times the days of credit lost.
    Multiply it by the daily interest rate to get the financing cost.
    """
    agreed_terms = vendors.select(
        "vendor_num",
        *aliased_columns(
            agreed_days=f"try_cast(regexp_extract(payment_terms, {_NET_DAYS_PATTERN}) AS int)"
        ),
    ).dropna()
    invoice_terms = (
        invoices.where(f"invoice_amount > 0 AND {NOT_VOIDED}")
        .select(
            "vendor_num",
            "invoice_amount_usd",
            *aliased_columns(days="datediff(due_date, posting_date)"),
        )
        .where("days IS NOT NULL")
    )
    aggregations = aliased_columns(
        checked_invoices="count(*)",
        shortened_invoices="count(days_lost)",
        avg_days_lost=mean("days_lost"),
        usd_days_lost=total("invoice_amount_usd * days_lost"),
    )
    return (
        join_lookup(invoice_terms, agreed_terms, ["vendor_num"])
        .transform(derive, days_lost="IF(days < agreed_days, agreed_days - days, NULL)")
        .groupBy("vendor_num", "agreed_days")
        .agg(*aggregations)
        .where("shortened_invoices > 0")
    )
