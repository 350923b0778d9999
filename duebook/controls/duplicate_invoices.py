"""Duplicate invoice checks that go beyond the adjacent-row comparison used in enrichment.

All checks require invoices with parsed dates.
"""

from pyspark.sql import DataFrame

from duebook.enrichment.duplicate_risk import DUPLICATE_WINDOW_DAYS
from duebook.enrichment.rules import IS_PAID, NOT_VOIDED
from duebook.functions.expressions import derive, aliased_columns
from duebook.functions.text import match_key
from duebook.operators.components import linked_components
from duebook.operators.edit_distance import find_edit_distance_pairs
from duebook.operators.grouping import SkewAwareGrouping
from duebook.operators.ordered import OrderedGroups
from duebook.sources.scratch import reusable


def repeat_invoices(
    invoices: DataFrame, window_days: int = DUPLICATE_WINDOW_DAYS
) -> DataFrame:
    """Find invoices that repeat a vendor and amount within the window, with the latest prior match.

    Uses a sweep line: each invoice emits +1 on its posting date and -1 once its window expires. A
    running sum then counts the earlier matches without a self-join.
    """
    group_keys = ["vendor_num", "invoice_amount"]
    eligible_invoices = invoices.select(
        "invoice_num", *group_keys, "posting_date"
    ).dropna(subset=[*group_keys, "posting_date"])
    events = derive(eligible_invoices, step="explode(array(1, -1))")
    event_date_expr = f"date_add(posting_date, IF(step = 1, 0, {window_days + 1}))"
    window_counts = (
        OrderedGroups.of(
            events,
            SkewAwareGrouping.measure(eligible_invoices, *group_keys),
            event_date_expr,
            "step",
            "invoice_num",
        )
        .with_running_sums(in_window="step")
        .where("step = 1")
        .with_previous(previous="struct(invoice_num, posting_date)")
    )
    match_columns = aliased_columns(
        earlier_matches="in_window - 1",
        previous_invoice_num="previous.invoice_num",
        days_since_previous="datediff(posting_date, previous.posting_date)",
    )
    return window_counts.rows.where("in_window > 1").select(
        *eligible_invoices.columns, *match_columns
    )


def near_duplicate_references(invoices: DataFrame) -> DataFrame:
    """Find invoice pairs with the same amount, currency and date, and references within two edits.

    Vendor is not a blocking key, since an invoice is often re-entered under a second vendor record.
    """
    blocking_keys = ["invoice_amount", "currency", "invoice_date"]
    references = invoices.where("invoice_amount > 0").select(
        *blocking_keys,
        *aliased_columns(id="invoice_num", text=match_key("invoice_reference")),
    )
    return find_edit_distance_pairs(references, blocking_keys).toDF(
        "invoice_a", "invoice_b", "edit_distance"
    )


def duplicate_invoice_cases(invoices: DataFrame) -> DataFrame:
    """Cluster suspected duplicate invoices into cases, and count the paid invoices in each.

    Two invoice numbers are linked if they share an amount and currency, plus either a reference or
    a vendor and invoice date. Each case is a connected component of the resulting graph.
    """
    eligible_invoices = derive(
        invoices.where(f"invoice_amount > 0 AND {NOT_VOIDED}").dropna(
            subset=["invoice_num", "currency"]
        ),
        reference=match_key("invoice_reference"),
    )
    # Normalised references contain no spaces, so they cannot collide with a date-vendor key.
    link_keys_expr = (
        "explode(array(reference, concat(unix_date(invoice_date), ' ', vendor_num)))"
    )
    links = (
        derive(eligible_invoices, evidence=link_keys_expr)
        .where("evidence IS NOT NULL")
        .selectExpr(
            "invoice_num AS node", "struct(currency, invoice_amount, evidence) AS link"
        )
    )
    paid_invoices = (
        eligible_invoices.where(IS_PAID)
        .selectExpr("invoice_num", "true AS was_paid")
        .distinct()
    )
    cases = reusable(
        linked_components(links)
        .selectExpr("node AS invoice_num", "component AS case_id", "size AS case_size")
        .join(paid_invoices, "invoice_num", "left")
    )
    case_grouping = SkewAwareGrouping.measure(cases, "case_id")
    return case_grouping.with_aggregates(cases, paid_invoices="count(was_paid)").drop(
        "was_paid"
    )
