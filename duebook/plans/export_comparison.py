"""Compare two full invoice exports and compute the resulting change in spend."""

from pyspark.sql import DataFrame

from duebook.controls.data_quality import row_fingerprint
from duebook.functions.expressions import (
    array_literal,
    derive,
    first_match,
    aliased_columns,
)
from duebook.functions.money import reporting_rate, to_usd, total
from duebook.operators.grouping import SkewAwareGrouping
from duebook.operators.sieve import prefilter_by_keys
from duebook.schema import INVOICE_SCHEMA, require_columns
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.scratch import materialize, reusable, scratch_scope, store


@scratch_scope()
def write_export_differences(
    old: DataFrame, new: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Overwrite ``<folder>/differences`` with the result of ``compare_exports`` and return it."""
    return store(compare_exports(old, new, settings), f"{folder}/differences")


def compare_exports(
    old: DataFrame, new: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per added, removed or changed invoice number, including null.

    Invoice columns present in both exports are compared exactly. Duplicate rows count, but row
    order is ignored. ``changed_columns`` lists the columns whose distinct values differ, so it is
    empty if only a duplicate was added or removed. ``spend_change_usd`` sums to the change in
    total spend.

    The exports are compared by row fingerprint, so full rows are shuffled only for changed
    invoice numbers.

    Raises:
        ValueError: If either export is missing required columns.
    """
    columns = [
        name for name in INVOICE_SCHEMA if name in old.columns and name in new.columns
    ]
    require_columns(columns)
    combined = derive(old.select(*columns), side="-1").union(
        derive(new.select(*columns), side="1")
    )
    amount_usd = to_usd("invoice_amount", reporting_rate("currency", settings.rates))
    change_kind = first_match(
        [("old_rows = 0", "'added'"), ("new_rows = 0", "'removed'")], "'changed'"
    )
    diffs = materialize(
        combined.groupBy("invoice_num", *row_fingerprint(columns))
        .agg(
            *aliased_columns(
                old="count_if(side < 0)",
                new="count_if(side > 0)",
                usd=f"sum(side * {amount_usd})",
            )
        )
        .groupBy("invoice_num")
        .agg(
            *aliased_columns(
                old_rows="sum(old)",
                new_rows="sum(new)",
                spend_change_usd=total("usd"),
                differs="bool_or(old != new)",
            )
        )
        .where("differs")
        .transform(derive, change_kind=change_kind)
    )
    changed_keys = diffs.where("change_kind = 'changed'").select(
        "invoice_num", *aliased_columns(is_pair="old_rows + new_rows = 2")
    )
    candidates, _ = prefilter_by_keys(combined, changed_keys, ["invoice_num"])
    changed_rows = reusable(
        SkewAwareGrouping.measure(combined, "invoice_num").join_groups(
            candidates, changed_keys
        )
    )
    column_diffs = _diff_row_pairs(changed_rows.where("is_pair"), columns).union(
        _find_changed_columns(changed_rows.where("NOT is_pair"), columns)
    )
    return diffs.join(
        column_diffs, diffs.invoice_num.eqNullSafe(column_diffs.number), "left"
    ).select(
        "invoice_num",
        "change_kind",
        "old_rows",
        "new_rows",
        *aliased_columns(
            changed_columns="IF(change_kind = 'changed', coalesce(names, ''), NULL)"
        ),
        "spend_change_usd",
    )


def _string_array_sql(columns: list[str]) -> str:
    return f"array({', '.join(f'string({name})' for name in columns)})"


def _diff_row_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Like ``_find_changed_columns``, but avoids the explode for keys with one row per side."""
    changed_names = f"filter({array_literal(columns)}, (name, place) -> NOT cells[place] <=> earlier[place])"
    return (
        df.select(
            "side",
            *aliased_columns(number="invoice_num", cells=_string_array_sql(columns)),
        )
        .transform(
            derive, earlier="lag(cells) OVER (PARTITION BY number ORDER BY side)"
        )
        .where("side > 0")
        .select("number", *aliased_columns(names=f"array_join({changed_names}, ',')"))
    )


def _find_changed_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return the ``names`` of columns with a value found in only one export, per ``number``."""
    changed_names = f"transform(sort_array(collect_set(place)), found -> {array_literal(columns)}[found])"
    return (
        df.selectExpr(
            "invoice_num AS number",
            "side",
            f"posexplode({_string_array_sql(columns)}) AS (place, value)",
        )
        .groupBy("number", "place", "value")
        .agg(*aliased_columns(on_one_side="min(side) = max(side)"))
        .where("on_one_side")
        .groupBy("number")
        .agg(*aliased_columns(names=f"array_join({changed_names}, ',')"))
    )
