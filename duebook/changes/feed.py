"""Change feed ordering. Events can be late or duplicated, so arrival order is never used."""

from pyspark.sql import DataFrame

from duebook.operators.grouping import SkewAwareGrouping
from duebook.operators.ordered import OrderedGroups
from duebook.operators.top import latest_per_key

CHANGE_ORDER = ("changed_at", "update_id")
IS_DELETE = "(change_type <=> 'D')"
IS_INSERT = "change_type = 'I'"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each invoice number, which may be a delete."""
    return latest_per_key(changes, ["invoice_num"], CHANGE_ORDER)


def group_changes_by_invoice(changes: DataFrame) -> OrderedGroups:
    """Group changes by invoice number in event-time order, so duplicates are adjacent."""
    return OrderedGroups.of(
        changes, SkewAwareGrouping.measure(changes, "invoice_num"), *CHANGE_ORDER
    )
