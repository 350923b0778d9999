"""Invoice anomaly scoring based on amount, timing, payment terms and expense coding."""

from pyspark.sql import DataFrame

from duebook.functions.expressions import derive, aliased_columns, nth, is_in
from duebook.functions.text import has_content
from duebook.operators.grouping import SkewAwareGrouping, join_lookup
from duebook.sizing import repartition_if_small
from duebook.sources.scratch import materialize

# Features used for anomaly scoring. Amounts and day counts are bucketed by order of magnitude,
# using asinh as a log-like transform that also handles zero and negative values.
ANOMALY_FEATURES = {
    "amount": "rint(asinh(invoice_amount_usd))",
    "share_paid": "rint(4 * try_divide(double(amount_paid), double(invoice_amount)))",
    "posting_delay": "rint(asinh(datediff(posting_date, invoice_date)))",
    "days_allowed": "rint(asinh(datediff(due_date, posting_date)))",
    "days_to_pay": "rint(asinh(datediff(payment_date, posting_date)))",
    "terms": "payment_terms",
    "currency": "currency",
    "expense_type": "expense_type",
    "cost_center": "cost_center",
    "account": "gl_account",
    "purchase_order": has_content("po_number"),
}

# Every feature is scored on its own, and some are also scored conditional on a second feature.
_FEATURE_PAIRS = (
    *((feature, "NULL") for feature in ANOMALY_FEATURES),
    ("amount", "expense_type"),
    ("expense_type", "cost_center"),
    ("expense_type", "account"),
    ("days_allowed", "terms"),
    ("purchase_order", "amount"),
)

_PRIOR_INVOICES = 5
_ID_COLUMNS = ("invoice_num", "vendor_num", "posting_date", "invoice_amount_usd")


def score_anomalies(invoices: DataFrame) -> DataFrame:
    """Return each invoice's ``anomaly_score`` (0 if entirely typical) and ``main_reason``.

    Computes a histogram-based outlier score (Goldstein and Dengel, 2012) per vendor. Each feature
    contributes the log ratio of the mode's frequency to that of the invoice's value, taking the
    maximum over its comparisons. An amount can therefore be normal for rent but anomalous for
    freight. Counts are leave-one-out and are smoothed with a prior from all vendors to handle
    those with little history. Requires parsed dates and USD amounts.
    """
    features = materialize(
        repartition_if_small(
            invoices.select(*_ID_COLUMNS, *aliased_columns(**ANOMALY_FEATURES))
        ).transform(derive, row_id="monotonically_increasing_id()")
    )
    # For each comparison, ``peers`` identifies the conditioning group and ``cell`` the histogram bin.
    stack_args = ", ".join(
        f"{index}, xxhash64({index}, {given}), xxhash64({index}, {given}, 0, {feature})"
        for index, (feature, given) in enumerate(_FEATURE_PAIRS)
    )
    observations = features.selectExpr(
        "row_id",
        "xxhash64(vendor_num) AS vendor",
        f"stack({len(_FEATURE_PAIRS)}, {stack_args}) AS (comparison, peers, cell)",
    )

    def max_rarity_expr(feature: str) -> str:
        comparison_ids = [
            index for index, (name, _) in enumerate(_FEATURE_PAIRS) if name == feature
        ]
        return f"max(IF({is_in('comparison', comparison_ids)}, rarity, 0))"

    rarities = (
        join_lookup(
            observations,
            materialize(_score_cell_rarity(observations)),
            ["vendor", "cell"],
        )
        .groupBy("row_id")
        .agg(
            *aliased_columns(
                rarities=f"array({', '.join(map(max_rarity_expr, ANOMALY_FEATURES))})"
            )
        )
    )
    score_columns = aliased_columns(
        anomaly_score="coalesce(aggregate(rarities, 0D, (sum, rarity) -> sum + rarity), 0)",
        main_reason=nth(
            "int(array_position(rarities, array_max(rarities)))", ANOMALY_FEATURES
        ),
    )
    return features.join(rarities, "row_id", "left").select(
        *_ID_COLUMNS, *score_columns
    )


def _score_cell_rarity(observations: DataFrame) -> DataFrame:
    """Compute ``rarity`` per ``vendor`` and ``cell``, omitting modal cells, which score zero."""
    cells = materialize(
        observations.groupBy("vendor", "peers", "cell").agg(
            *aliased_columns(invoices="count(*)")
        )
    )
    global_counts = materialize(
        cells.groupBy("peers", "cell").agg(*aliased_columns(uses="sum(invoices)"))
    )
    priors = (
        SkewAwareGrouping.measure(global_counts, "peers")
        .with_aggregates(global_counts, all_uses="sum(uses)", most_uses="max(uses)")
        .select(
            "cell",
            *aliased_columns(
                prior=f"{_PRIOR_INVOICES} * uses / all_uses",
                top_prior=f"{_PRIOR_INVOICES} * most_uses / all_uses",
            ),
        )
    )
    smoothed_counts = derive(
        join_lookup(cells, priors, ["cell"]), support="invoices - 1 + prior"
    )
    return (
        SkewAwareGrouping.measure(cells, "vendor", "peers")
        .with_aggregates(smoothed_counts, top_support="max(support)")
        .select(
            "vendor",
            "cell",
            *aliased_columns(rarity="ln(greatest(top_support, top_prior) / support)"),
        )
        .where("rarity > 0")
    )
