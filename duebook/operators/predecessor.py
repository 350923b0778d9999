"""Skew-aware ``lag`` for groups of any size, costing little more than one scan and one shuffle.

``OrderedGroups`` gives the same result but scans and shuffles hot groups several times, which is
expensive for wide rows and unnecessary for a lag of one. Here, hot groups are split into slices at
sampled range bounds. Each boundary row is also copied into the next slice, where it acts as the
first row's predecessor.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, get, try_element_at, when

from duebook.functions.expressions import derive, aliased_columns
from duebook.operators.grouping import SkewAwareGrouping
from duebook.operators.ordered import OrderedGroups
from duebook.sizing import shuffle_partitions, task_rows
from duebook.sources.scratch import materialize

_BOUNDS_PER_PARTITION = 8


def with_predecessor(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    tie_breakers: Sequence[str],
    value: str,
) -> DataFrame:
    """Add ``_before``, the struct expression ``value`` from the key's previous row, if any.

    Rows are sorted by ``order`` and then ``tie_breakers``, ascending with nulls last. Only ``key``
    and ``order`` are sampled, so together they should be nearly unique. Falls back to
    ``OrderedGroups`` if too many rows tie on them.
    """
    full_order = [*order, *tie_breakers]
    grouping = SkewAwareGrouping.measure(rows, key)
    sort_key = (
        f"struct({key}, {', '.join(f'{column} IS NULL, {column}' for column in order)})"
    )
    hot_sort_key = f"IF({grouping.is_hot}, {sort_key}, NULL)"
    sampled_bounds = (
        _sample_range_bounds(rows, hot_sort_key, grouping.hot_rows)
        if grouping.hot
        else None
    )
    if sampled_bounds is None:
        return (
            OrderedGroups.of(rows, grouping, *full_order)
            .with_previous(_before=value)
            .rows
        )

    bounds, num_bounds = sampled_bounds
    sliced_df = _with_slice(derive(rows, _place=hot_sort_key), bounds, num_bounds)
    is_boundary = get(bounds, "_slice") == col("_place")
    slice_offsets = when(is_boundary, expr("array(0, 1)")).otherwise(expr("array(0)"))
    order_by = ", ".join(f"{column} NULLS LAST" for column in full_order)
    window = f"PARTITION BY {key}, _slice + _echo ORDER BY {order_by}"
    return (
        sliced_df.withColumn("_echo", explode(slice_offsets))
        .transform(derive, _before=f"lag({value}) OVER ({window})")
        .where("_echo = 0")
        .drop("_place", "_slice", "_echo")
    )


def _sample_range_bounds(
    rows: DataFrame, sort_key: str, hot_row_count: int
) -> tuple[Column, int] | None:
    """Sample a few range bounds per shuffle partition from the hot rows.

    Returns the sorted bounds and their count, or ``None`` if the rows that share one sort key would
    overload a task.
    """
    sample_size = _BOUNDS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, sample_size / hot_row_count)
    aggregates = aliased_columns(
        cuts="sort_array(collect_list(place))", run="coalesce(max(times_drawn), 0)"
    )
    summary_df = materialize(
        rows.sample(fraction, seed=0)
        .select(*aliased_columns(place=sort_key))
        .groupBy("place")
        .agg(*aliased_columns(times_drawn="count(place)"))
        .agg(*aggregates)
    )
    num_bounds, max_ties = summary_df.selectExpr("size(cuts)", "run").first()
    if max_ties > max(_BOUNDS_PER_PARTITION, task_rows(rows.sparkSession) * fraction):
        return None
    return summary_df.select("cuts").scalar(), num_bounds


def _with_slice(rows: DataFrame, bounds: Column, num_bounds: int) -> DataFrame:
    """Add ``_slice``, the number of bounds below the sort key ``_place``, using binary search."""
    rows = derive(rows, _slice="0")
    slice_index = col("_slice")
    for power in reversed(range(num_bounds.bit_length())):
        probe_index = slice_index + 2**power
        is_above_bound = try_element_at(bounds, probe_index) < col("_place")
        rows = rows.withColumn(
            "_slice", when(is_above_bound, probe_index).otherwise(slice_index)
        )
    return rows
