"""Invoice amount checks: per-vendor outlier detection and purchase order matching."""

from pyspark.sql import DataFrame

from duebook.enrichment.rules import NOT_VOIDED
from duebook.functions.expressions import (
    derive,
    first_match,
    null_safe_flag,
    aliased_columns,
)
from duebook.functions.money import cast_to_total
from duebook.functions.text import has_content, strip
from duebook.operators.grouping import SkewAwareGrouping
from duebook.operators.ordered import OrderedGroups, with_cumulative_sum
from duebook.schema import MONEY_TYPE


def invoice_amount_outliers(
    invoices: DataFrame, mad_threshold: int = 10, min_invoices: int = 10
) -> DataFrame:
    """Find high outliers per vendor and currency using the median absolute deviation (MAD).

    An outlier is more than ``mad_threshold`` MADs above the median. Both statistics are exact and,
    unlike the mean, robust to the outliers themselves.
    """
    group_keys = ["vendor_num", "currency"]
    eligible_invoices = invoices.where("invoice_amount > 0").dropna(subset=group_keys)
    eligible_invoices = eligible_invoices.select(
        "invoice_num", *group_keys, "invoice_amount"
    )
    return (
        OrderedGroups.of(
            eligible_invoices,
            SkewAwareGrouping.measure(eligible_invoices, *group_keys),
            "invoice_amount",
        )
        .with_lower_median("median_amount")
        .where(f"group_size >= {min_invoices}")
        .derive(excess=f"CAST(invoice_amount - median_amount AS {MONEY_TYPE})")
        .reordered("abs(excess)")
        .with_lower_median("median_deviation")
        .rows.where(
            f"median_deviation > 0 AND excess > median_deviation * {mad_threshold}"
        )
        .selectExpr(
            *eligible_invoices.columns,
            "group_size",
            "median_amount",
            "median_deviation",
            "double(excess) / double(median_deviation) AS score",
        )
    )


def po_billing_check(invoices: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Validate invoices against their purchase orders: existence, vendor, currency and total.

    ``billed_to_date`` is the running total of the order's invoices that pass the first three
    checks, up to and including the current invoice's posting date. Null posting dates sort last.
    Invoices without a PO number are excluded. Requires parsed dates.
    """
    po_invoices = invoices.where(f"{NOT_VOIDED} AND {has_content('po_number')}")
    po_invoices = derive(po_invoices, po_number=strip("po_number"))
    orders = purchase_orders.selectExpr(
        "po_number", "order_amount", "struct(vendor_num, currency) AS agreed"
    )
    mismatch_expr = first_match(
        [
            ("agreed IS NULL", "'unknown_order'"),
            (
                f"NOT {null_safe_flag('vendor_num = agreed.vendor_num')}",
                "'vendor_mismatch'",
            ),
            (
                f"NOT {null_safe_flag('currency = agreed.currency')}",
                "'currency_mismatch'",
            ),
        ]
    )
    po_grouping = SkewAwareGrouping.measure(po_invoices, "po_number")
    output_columns = ["invoice_num", "po_number", "invoice_amount", "order_amount"]
    checked_invoices = po_grouping.join(po_invoices, orders, "left").select(
        *output_columns, "posting_date", *aliased_columns(mismatch=mismatch_expr)
    )
    matched_amount_expr = "IF(mismatch IS NULL, coalesce(invoice_amount, 0), 0)"
    running_totals = with_cumulative_sum(
        checked_invoices, po_grouping, order="posting_date", value=matched_amount_expr
    )
    outcome_columns = aliased_columns(
        billed_to_date=f"IF(mismatch IS NULL, {cast_to_total('cumulative')}, NULL)",
        outcome="coalesce(mismatch, IF(cumulative > order_amount, 'over_billed', 'matched'))",
    )
    return running_totals.select(*output_columns, *outcome_columns)
