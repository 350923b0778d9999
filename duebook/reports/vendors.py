"""Vendor performance and concentration reports, keyed by vendor number as names are not unique."""

from pyspark.sql import DataFrame

from duebook.enrichment.rules import IS_PAID
from duebook.functions.expressions import aliased_columns
from duebook.functions.money import cast_to_total, total
from duebook.functions.ratios import percentage
from duebook.operators.grouping import SkewAwareGrouping
from duebook.operators.hierarchy import find_roots
from duebook.operators.ordered import OrderedGroups, with_cumulative_sum
from duebook.reports.questions import PARETO_SHARE_PCT
from duebook.sources.scratch import reusable


def vendor_scorecard(enriched: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return each vendor's spend rank, top issue, and on-time, discount and PO match rates."""
    issue_aggregations = aliased_columns(
        invoices="count(*)",
        spend="sum(invoice_amount_usd)",
        overdue=total("outstanding_amount_usd", where="is_overdue"),
        paid=f"count_if({IS_PAID})",
        late="count_if(late_payment_flag)",
        captured="count_if(discount_captured_calc)",
        missed="count_if(discount_missed_calc)",
        po_based="count_if(is_po_based)",
        first_pass="count_if(first_pass_match)",
    )
    vendor_aggregations = aliased_columns(
        invoice_count="sum(invoices)",
        spend_usd=total("spend"),
        overdue_usd=total("overdue"),
        on_time_rate_pct=percentage("sum(paid - late)", "sum(paid)"),
        discount_capture_rate_pct=percentage("sum(captured)", "sum(captured + missed)"),
        first_pass_rate_pct=percentage("sum(first_pass)", "sum(po_based)"),
        top_issue="min_by(issue_type, struct(-invoices, issue_type)) FILTER (WHERE is_exception)",
    )
    vendor_metrics = reusable(
        enriched.where("vendor_num IS NOT NULL")
        .groupBy("vendor_num", "is_exception", "issue_type")
        .agg(*issue_aggregations)
        .groupBy("vendor_num")
        .agg(*vendor_aggregations)
    )
    ranked = with_cumulative_sum(
        vendor_metrics,
        SkewAwareGrouping.measure(vendor_metrics),
        order="spend_usd",
        value="1",
    )
    vendor_names = vendors.select("vendor_num", "vendor_name")
    return ranked.join(vendor_names, "vendor_num", "left").selectExpr(
        "vendor_num",
        "vendor_name",
        "invoice_count",
        "spend_usd",
        "1 + overall - cumulative AS spend_rank",
        "overdue_usd",
        "on_time_rate_pct",
        "discount_capture_rate_pct",
        "first_pass_rate_pct",
        "top_issue",
    )


def vendor_concentration_by_expense(enriched: DataFrame) -> DataFrame:
    """Return vendor concentration per expense type, counting only vendors with positive spend.

    ``concentration_index`` is the Herfindahl index: the sum of the vendors' squared shares.
    """
    vendor_spend = reusable(
        enriched.where("vendor_num IS NOT NULL")
        .groupBy("expense_type", "vendor_num")
        .agg(*aliased_columns(spend="sum(invoice_amount_usd)"))
        .where("spend > 0")
    )
    ranked = (
        OrderedGroups.of(
            vendor_spend,
            SkewAwareGrouping.measure(vendor_spend, "expense_type"),
            "-spend",
            "vendor_num",
        )
        .with_running_sums(spend_so_far="spend")
        .with_group_sums(all_spend="spend")
        .derive(
            spend_before="spend_so_far - spend",
            share="double(spend) / double(all_spend)",
        )
    )
    aggregations = aliased_columns(
        vendor_count="count(*)",
        spend_usd=total("spend"),
        top_vendor_num="min(IF(spend_before = 0, vendor_num, NULL))",
        top_share="max(share)",
        concentration_index="sum(share * share)",
        vendors_for_80=f"count_if(spend_before * 100 < all_spend * {PARETO_SHARE_PCT})",
    )
    return ranked.rows.groupBy("expense_type").agg(*aggregations)


def vendor_group_spend(enriched: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return each vendor in the vendor master with its ultimate parent, own spend and group spend.

    Traversal stops when a parent is missing from the vendor master. If the hierarchy has a cycle,
    the lowest vendor number in the cycle becomes the root.
    """
    vendor_roots = find_roots(
        vendors.selectExpr("vendor_num AS node", "parent_vendor_num AS parent")
    )
    vendor_spend = enriched.groupBy("vendor_num").agg(
        *aliased_columns(spend="sum(invoice_amount_usd)")
    )
    group_members = reusable(
        vendor_roots.selectExpr(
            "node AS vendor_num", "top AS group_vendor_num", "depth"
        ).join(vendor_spend, "vendor_num", "left")
    )
    with_group_totals = SkewAwareGrouping.measure(
        group_members, "group_vendor_num"
    ).with_aggregates(group_members, group_size="count(*)", group_spend="sum(spend)")
    spend_columns = aliased_columns(
        own_spend_usd=cast_to_total("spend"),
        group_spend_usd=cast_to_total("group_spend"),
    )
    return with_group_totals.select(
        "vendor_num", "group_vendor_num", "depth", "group_size", *spend_columns
    )
