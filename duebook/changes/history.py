"""Version history, status transitions and aging migration derived from the change feed."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from duebook.changes.feed import (
    CHANGE_ORDER,
    IS_DELETE,
    group_changes_by_invoice,
    get_latest_changes,
)
from duebook.enrichment.rules import IS_UNSETTLED, aging_bucket
from duebook.functions.dates import whole_seconds_between
from duebook.functions.expressions import derive, first_match, literal, aliased_columns
from duebook.functions.money import total
from duebook.functions.ratios import mean, percentage
from duebook.operators.grouping import SkewAwareGrouping, join_lookup
from duebook.operators.ordered import OrderedGroups
from duebook.sources.scratch import reusable, scratch_scope, store

TRACKED_COLUMNS = (
    "vendor_num",
    "cost_center",
    "status",
    "invoice_amount",
    "amount_paid",
)


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per invoice version and its validity period.

    Changes that modify no tracked column, including duplicate events, do not create a version.
    A delete closes the current version, and the next non-delete change always opens a new one.
    """
    state_expr = f"struct({IS_DELETE} AS deleted, {', '.join(TRACKED_COLUMNS)})"
    versions = (
        group_changes_by_invoice(
            changes.select(
                "invoice_num", "change_type", *CHANGE_ORDER, *TRACKED_COLUMNS
            )
        )
        .with_previous(state_before=state_expr)
        .where(f"state_before IS DISTINCT FROM {state_expr}")
        .with_next(valid_to="changed_at")
        .where(f"NOT {IS_DELETE}")
        .with_running_sums(version_no="1")
    )
    return versions.rows.selectExpr(
        "invoice_num",
        "int(version_no) AS version_no",
        "update_id",
        *TRACKED_COLUMNS,
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


@scratch_scope()
def write_version_history(changes: DataFrame, folder: str) -> DataFrame:
    """Rebuild the ``versions`` table in ``folder`` from the full change feed, and return it."""
    return store(build_version_history(changes), f"{folder}/versions")


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at the given timestamp, at most one per invoice."""
    as_of_expr = literal(as_of)
    return history.where(
        f"valid_from <= {as_of_expr} AND (is_current OR valid_to > {as_of_expr})"
    )


def build_status_intervals(changes: DataFrame) -> DataFrame:
    """Return each invoice's contiguous status intervals, from ``started_at`` to ``ended_at``.

    ``ended_at`` is null for ongoing intervals, and ``update_id`` comes from the interval's first
    change. A delete or a null status closes the current interval without opening a new one.
    """
    statuses = changes.select(
        "invoice_num",
        *CHANGE_ORDER,
        *aliased_columns(status=f"IF({IS_DELETE}, NULL, status)"),
    )
    return (
        group_changes_by_invoice(statuses)
        .with_previous(status_before="struct(status)")
        .where("status_before IS DISTINCT FROM struct(status)")
        .with_next(ended_at="changed_at")
        .rows.where("status IS NOT NULL")
        .selectExpr(
            "update_id", "invoice_num", "status", "changed_at AS started_at", "ended_at"
        )
    )


def status_dwell_times(changes: DataFrame) -> DataFrame:
    """Count finished and ongoing intervals per status, and summarise their durations.

    The mean, median and maximum cover finished intervals only.
    """
    duration_counts = reusable(
        build_status_intervals(changes)
        .groupBy(
            "status",
            *aliased_columns(seconds=whole_seconds_between("started_at", "ended_at")),
        )
        .agg(
            *aliased_columns(
                finished="count(ended_at)", ongoing="count_if(ended_at IS NULL)"
            )
        )
    )
    aggregations = aliased_columns(
        finished_spells="sum(finished)",
        ongoing_spells="sum(ongoing)",
        avg_seconds="try_divide(sum(double(seconds) * finished), sum(finished))",
        median_seconds="max(median)",
        max_seconds="max(seconds)",
    )
    return (
        OrderedGroups.of(
            duration_counts,
            SkewAwareGrouping.measure(duration_counts, "status"),
            "seconds",
        )
        .with_lower_median("median", weight="finished")
        .rows.groupBy("status")
        .agg(*aggregations)
    )


def status_transitions(changes: DataFrame) -> DataFrame:
    """Count transitions between statuses, with the average time spent in the source status.

    This shows the actual workflow, including rework loops and invalid transitions such as leaving
    Paid. ``share_pct`` is relative to all transitions from the source status. Deletes map to the
    status Deleted, and other changes with a null status are ignored.
    """
    status_expr = f"IF({IS_DELETE}, 'Deleted', status)"
    statuses = changes.select(
        "invoice_num", *CHANGE_ORDER, *aliased_columns(status=status_expr)
    )
    transitions = (
        group_changes_by_invoice(statuses.where("status IS NOT NULL"))
        .with_previous(from_status="status")
        .where("from_status IS DISTINCT FROM status")
        .with_previous(entered_at="changed_at")
        .rows.where("from_status IS NOT NULL")
    )
    aggregations = aliased_columns(
        move_count="count(*)",
        avg_seconds_before=mean(whole_seconds_between("entered_at", "changed_at")),
    )
    outgoing_count_expr = "sum(move_count) OVER (PARTITION BY from_status)"
    return (
        transitions.groupBy("from_status", *aliased_columns(to_status="status"))
        .agg(*aggregations)
        .transform(derive, share_pct=percentage("move_count", outgoing_count_expr))
    )


def aging_migration(
    enriched: DataFrame, changes: DataFrame, follow_up_date: date
) -> DataFrame:
    """Summarise each aging bucket's unsettled invoices by their state at ``follow_up_date``.

    The state is Deleted, Voided, Settled or an aging bucket. Invoices with no changes are aged to
    that date. ``changes`` must have parsed dates.
    """
    follow_up_bucket_expr = aging_bucket(
        f"datediff({literal(follow_up_date)}, due_date)"
    )
    state_expr = first_match(
        [
            (IS_DELETE, "'Deleted'"),
            ("status = 'Voided'", "'Voided'"),
            (IS_UNSETTLED, follow_up_bucket_expr),
        ],
        otherwise="'Settled'",
    )
    latest_states = get_latest_changes(
        changes.where(f"date(changed_at) <= {literal(follow_up_date)}").transform(
            derive, changed_to=state_expr
        )
    ).select("invoice_num", "changed_to")
    opening_balances = enriched.where(IS_UNSETTLED).select(
        "invoice_num",
        "outstanding_amount_usd",
        *aliased_columns(from_bucket="aging_bucket", aged_to=follow_up_bucket_expr),
    )
    bucket_total_expr = "sum(invoice_count) OVER (PARTITION BY from_bucket)"
    return (
        join_lookup(opening_balances, latest_states, ["invoice_num"], "left")
        .groupBy(
            "from_bucket", *aliased_columns(to_state="coalesce(changed_to, aged_to)")
        )
        .agg(
            *aliased_columns(
                invoice_count="count(*)",
                opening_balance_usd=total("outstanding_amount_usd"),
            )
        )
        .transform(derive, share_pct=percentage("invoice_count", bucket_total_expr))
    )
