"""Greedy budget allocation: select items in order, skipping any that exceed the remaining budget."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.functions.expressions import derive, first_match
from duebook.functions.money import cast_to_total
from duebook.operators.grouping import SkewAwareGrouping
from duebook.operators.ordered import OrderedGroups
from duebook.sources.scratch import WorkingTable, materialize


def select_within_budget(
    items: DataFrame, grouping: SkewAwareGrouping, order_by: Sequence[str]
) -> DataFrame:
    """Add ``is_selected`` and ``budget_left`` to items with a positive ``cost`` and a ``budget``.

    Within each group, the budget must be constant and ``order_by`` must produce no ties.

    Each decision depends on all earlier ones, but a hot group is never scanned in a single task.
    Rounds of running sums resolve its items in bulk, each at least halving the remaining budget,
    until the affordable items fit in one task. One or two rounds are usually enough.
    """
    resolved, working_table = [], WorkingTable()
    pending = derive(items, _left="budget")
    pending_grouping = grouping
    while pending_grouping.hot:
        round_result = working_table.replace(
            _run_halving_round(pending, pending_grouping, order_by)
        )
        resolved.append(materialize(round_result.where("is_selected IS NOT NULL")))
        pending = round_result.where("is_selected IS NULL").drop("is_selected")
        pending_grouping = SkewAwareGrouping.measure(pending, *grouping.keys)
    resolved.append(_select_sequentially(pending, pending_grouping, order_by))

    return (
        OrderedGroups.of(reduce(DataFrame.unionByName, resolved), grouping, *order_by)
        .with_running_sums(_spent="IF(is_selected, cost, 0)")
        .derive(budget_left=cast_to_total("budget - _spent"))
        .rows.drop("_left", "_spent")
    )


def _run_halving_round(
    pending: DataFrame, grouping: SkewAwareGrouping, order_by: Sequence[str]
) -> DataFrame:
    """Resolve each group's items through the first misprediction, leaving under half of ``_left``.

    An item is cheap if it costs at most half of the round's starting budget. The round speculates
    that only cheap items fit, so a misprediction is a cheap item that does not fit or an expensive
    one that does. Items after the first misprediction stay unresolved if they are still affordable.
    """
    state_expr = "struct(_turn AS turn, _before - IF(_fits, cost, 0) AS rest)"
    speculated = (
        OrderedGroups.of(pending, grouping, *order_by)
        .derive(_cheap="cost * 2 <= _left")
        .with_running_sums(_turn="1", _cheap_costs="IF(_cheap, cost, 0)")
        .derive(_before="_left - _cheap_costs + IF(_cheap, cost, 0)")
        .derive(_fits="cost <= _before")
        .with_running_minimums(_surprise=f"IF(_cheap = _fits, NULL, {state_expr})")
    )
    cases = [
        ("_surprise IS NULL OR _turn = _surprise.turn", "_fits"),
        ("cost > _surprise.rest", "false"),
    ]
    result = derive(
        speculated.rows,
        is_selected=first_match(cases),
        _left=cast_to_total("_surprise.rest"),
    )
    return result.select(*pending.columns, "is_selected")


def _select_sequentially(
    pending: DataFrame, grouping: SkewAwareGrouping, order_by: Sequence[str]
) -> DataFrame:
    """Select items with a sequential scan over sorted Arrow batches. Requires that no group is hot."""

    def select_in_partition(batches):
        remaining = 0
        for batch in batches:
            opening_budgets = batch["_opening"].to_pylist()
            costs = batch["cost"].to_pylist()
            selection_mask = []
            for opening_budget, cost in zip(opening_budgets, costs, strict=True):
                remaining = remaining if opening_budget is None else opening_budget
                selection_mask.append(cost <= remaining)
                remaining -= cost if selection_mask[-1] else 0
            yield batch.append_column(
                "is_selected", pa.array(selection_mask, pa.bool_())
            )

    sorted_items = (
        OrderedGroups.of(pending, grouping, *order_by)
        .with_running_sums(_turn="1")
        .derive(_opening="IF(_turn = 1, _left, NULL)")
        .rows.sortWithinPartitions(*grouping.keys, "_turn")
    )
    output_schema = derive(sorted_items, is_selected="boolean(NULL)").schema
    return sorted_items.mapInArrow(select_in_partition, output_schema).drop(
        "_turn", "_opening"
    )
