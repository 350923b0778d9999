"""Skew-aware window functions for groups of any size.

A standard window sorts each group in a single task. Here, hot groups are first range-partitioned
into consecutive slices. The window function runs on each slice independently, and one carry-over
value per slice, computed from the other slices, is joined back. All other groups use a standard
window.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from duebook.functions.expressions import derive, aliased_columns
from duebook.operators.grouping import SkewAwareGrouping
from duebook.sizing import row_spreader, shuffle_partitions
from duebook.sources.scratch import materialize

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class _WindowFunction(NamedTuple):
    """SQL templates for the four phases of a window function, over value ``x`` and window ``w``."""

    over_rows: str
    slice_summary: str
    over_summaries: str
    combined: str


_LAG = _WindowFunction(
    over_rows="lag({x}) IGNORE NULLS OVER ({w})",
    slice_summary="max_by({x}, IF(({x}) IS NULL, NULL, _position))",
    over_summaries="lag({x}) IGNORE NULLS OVER ({w})",
    combined="coalesce({own}, {carried})",
)
_LEAD = _WindowFunction(
    over_rows="lead({x}) IGNORE NULLS OVER ({w})",
    slice_summary="min_by({x}, IF(({x}) IS NULL, NULL, _position))",
    over_summaries="lead({x}) IGNORE NULLS OVER ({w})",
    combined="coalesce({own}, {carried})",
)
_RUNNING_SUM = _WindowFunction(
    over_rows="sum({x}) OVER ({w} " + _CUMULATIVE_FRAME + ")",
    slice_summary="sum({x})",
    over_summaries="sum({x}) OVER ({w} " + _PRECEDING_FRAME + ")",
    combined="coalesce({own} + {carried}, {own}, {carried})",
)
_RUNNING_MIN = _WindowFunction(
    over_rows="min({x}) OVER ({w} " + _CUMULATIVE_FRAME + ")",
    slice_summary="min({x})",
    over_summaries="min({x}) OVER ({w} " + _PRECEDING_FRAME + ")",
    combined="least({own}, {carried})",
)
_GROUP_SUM = _WindowFunction(
    over_rows="sum({x}) OVER ({w} " + _UNBOUNDED_FRAME + ")",
    slice_summary="sum({x})",
    over_summaries="sum({x}) OVER ({w} " + _UNBOUNDED_FRAME + ")",
    combined="{carried}",
)


@dataclass(frozen=True)
class OrderedGroups:
    """Chainable window operations over ordered groups. Read the result from ``rows``."""

    _grouping: SkewAwareGrouping
    _order: tuple[str, ...]
    _ordinary: DataFrame
    _hot: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, grouping: SkewAwareGrouping, *order: str) -> Self:
        """Order each group by the given expressions, ascending with nulls last."""
        if not grouping.hot:
            return cls(grouping, order, rows, None)
        regular_df = rows.where(f"NOT {grouping.is_hot}")
        hot_df = rows.where(grouping.is_hot)
        return cls(grouping, order, regular_df, hot_df).reordered(*order)

    @classmethod
    def throughout(cls, rows: DataFrame, *order: str) -> Self:
        """Order all rows as one global group, range-partitioned regardless of its size."""
        return cls(SkewAwareGrouping(()), order, rows.limit(0), rows).reordered(*order)

    @property
    def rows(self) -> DataFrame:
        """The result DataFrame, including all columns added so far."""
        if self._hot is None:
            return self._ordinary
        return self._ordinary.unionByName(self._hot.drop("_slice", "_position"))

    def reordered(self, *order: str) -> Self:
        """Return the same groups with a new sort order. Only hot groups are reshuffled."""
        hot_df = (
            None
            if self._hot is None
            else _range_partition_groups(self._hot, self._grouping.keys, order)
        )
        return replace(self, _order=order, _hot=hot_df)

    def where(self, condition: str) -> Self:
        """Filter rows by a SQL condition. Subsequent operations see only the matching rows."""
        return self._transform(lambda rows: rows.where(condition))

    def derive(self, **expressions: str) -> Self:
        """Add columns from row-level SQL expressions."""
        return self._transform(lambda rows: derive(rows, **expressions))

    def with_previous(self, **expressions: str) -> Self:
        """Add the last non-null value before each row. Wrap a value in a struct to keep nulls."""
        return self._with_window(_LAG, expressions)

    def with_next(self, **expressions: str) -> Self:
        """Add the first non-null value after each row."""
        return self._with_window(_LEAD, expressions)

    def with_running_sums(self, **expressions: str) -> Self:
        """Add the sum up to and including each row. Tied rows are accumulated one at a time."""
        return self._with_window(_RUNNING_SUM, expressions)

    def with_running_minimums(self, **expressions: str) -> Self:
        """Add the minimum up to and including each row."""
        return self._with_window(_RUNNING_MIN, expressions)

    def with_group_sums(self, **expressions: str) -> Self:
        """Add the group total to each row."""
        return self._with_window(_GROUP_SUM, expressions)

    def with_lower_median(self, name: str, weight: str = "1") -> Self:
        """Add each group's exact median of the first sort expression, and its ``group_size``.

        If there are two middle values, the lower is used. Each row counts as ``weight`` occurrences
        of its value, and null values must have weight 0.
        """
        median_expr = f"min(IF(_through * 2 >= group_size, {self._order[0]}, NULL))"
        regular_df = (
            replace(self, _hot=None)
            .with_running_sums(_through=weight)
            .with_group_sums(group_size=weight)
            .derive(**{name: f"{median_expr} OVER ({self._grouping.partition_clause})"})
            .rows.drop("_through")
        )
        if self._hot is None:
            return replace(self, _ordinary=regular_df)

        hot_df = derive(
            self._hot.drop("group_size"), _group=self._grouping.as_one_value
        )
        # Safe to broadcast: one row per hot group, and fewer hot groups than shuffle partitions.
        medians_df = (
            _select_median_slices(hot_df, weight)
            .groupBy("_group")
            .agg(*aliased_columns(group_size="max(group_size)", **{name: median_expr}))
        )
        hot_df = hot_df.join(broadcast(medians_df), "_group").drop("_group")
        return replace(self, _ordinary=regular_df, _hot=hot_df)

    def _transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        hot_df = None if self._hot is None else func(self._hot)
        return replace(self, _ordinary=func(self._ordinary), _hot=hot_df)

    def _with_window(
        self, function: _WindowFunction, expressions: dict[str, str]
    ) -> Self:
        def build_window_exprs(window: str) -> dict[str, str]:
            return {
                name: function.over_rows.format(x=expr, w=window)
                for name, expr in expressions.items()
            }

        order_by = ", ".join(f"{expr} NULLS LAST" for expr in self._order)
        group_window = f"{self._grouping.partition_clause} ORDER BY {order_by}"
        regular_df = derive(self._ordinary, **build_window_exprs(group_window))
        if self._hot is None:
            return replace(self, _ordinary=regular_df)

        combined_exprs = {
            name: function.combined.format(own=name, carried=f"_carried.{name}")
            for name in expressions
        }
        # The explicit partition count prevents AQE from coalescing the slices.
        hot_df = (
            self._hot.repartition(shuffle_partitions(self._hot.sparkSession), "_slice")
            .transform(
                derive, **build_window_exprs("PARTITION BY _slice ORDER BY _position")
            )
            .join(broadcast(self._carried(function, expressions)), "_slice")
            .transform(derive, **combined_exprs)
            .drop("_carried")
        )
        return replace(self, _ordinary=regular_df, _hot=hot_df)

    def _carried(
        self, function: _WindowFunction, expressions: dict[str, str]
    ) -> DataFrame:
        """Compute each slice's carry-over values from the other slices in its group.

        There are fewer than twice as many slices as shuffle partitions, regardless of row count.
        """
        summary_exprs = {
            name: function.slice_summary.format(x=expr)
            for name, expr in expressions.items()
        }
        summary_window = f"{self._grouping.partition_clause} ORDER BY _slice"
        fields = [
            f"{function.over_summaries.format(x=name, w=summary_window)} AS {name}"
            for name in expressions
        ]
        return (
            self._hot.groupBy(*self._grouping.keys, "_slice")
            .agg(*aliased_columns(**summary_exprs))
            .selectExpr("_slice", f"struct({', '.join(fields)}) AS _carried")
        )


def _range_partition_groups(
    rows: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]
) -> DataFrame:
    """Range-partition and sort the rows, adding ``_slice`` and ``_position``.

    ``_slice`` identifies a group's rows in one partition, and ``_position`` increases within it.
    Range bounds are sampled, so the result is materialized to keep slices stable across reads and
    retries. The keys are omitted from the sort within partitions, which is much faster when its
    leading column has high cardinality.
    """
    sort_columns = [F.expr(expr).asc_nulls_last() for expr in order]
    partitioned_df = rows.repartitionByRange(
        *keys, *sort_columns, F.expr(row_spreader(rows))
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_columns)
    slice_id = f"struct({', '.join(['spark_partition_id() AS _number', *keys])})"
    return materialize(
        derive(sorted_df, _slice=slice_id, _position="monotonically_increasing_id()")
    )


def _select_median_slices(hot_df: DataFrame, weight: str) -> DataFrame:
    """Return the rows of the slices where a ``_group`` reaches half of its total weight.

    Adds the total weight as ``group_size`` and each row's inclusive cumulative weight as
    ``_through``. Only these slices need to be sorted to find the median.
    """
    offsets_df = (
        hot_df.groupBy("_group", "_slice")
        .agg(*aliased_columns(own=f"sum({weight})"))
        .transform(
            derive,
            _offset="sum(own) OVER (PARTITION BY _group ORDER BY _slice._number) - own",
            group_size="sum(own) OVER (PARTITION BY _group)",
        )
        .where("group_size BETWEEN _offset * 2 AND (_offset + own) * 2")
        .select("_slice", "_offset", "group_size")
    )
    slice_running_sum = f"sum({weight}) OVER (PARTITION BY _slice ORDER BY _position {_CUMULATIVE_FRAME})"
    return derive(
        hot_df.join(broadcast(offsets_df), "_slice"),
        _through=f"_offset + {slice_running_sum}",
    )


def sort_evenly(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort the rows, breaking ties by input position so that equal sort keys do not cause skew."""
    return rows.orderBy(*order, F.expr(row_spreader(rows)))


def with_cumulative_sum(
    rows: DataFrame, grouping: SkewAwareGrouping, order: str, value: str
) -> DataFrame:
    """Add the running sum of ``value`` as ``cumulative`` and its group total as ``overall``.

    Rows that tie on ``order`` get the same cumulative sum.
    """
    if not grouping.hot:
        window = f"{grouping.partition_clause} ORDER BY {order} NULLS LAST"
        return derive(
            rows,
            cumulative=f"sum({value}) OVER ({window})",
            overall=f"sum({value}) OVER ({window} {_UNBOUNDED_FRAME})",
        )
    hot_df = materialize(derive(rows.where(grouping.is_hot), _step=order))
    subtotals_df = hot_df.groupBy(*grouping.keys, "_step").agg(
        *aliased_columns(_amount=f"sum({value})")
    )
    sums_df = (
        OrderedGroups.of(
            subtotals_df,
            SkewAwareGrouping.measure(subtotals_df, *grouping.keys),
            "_step",
        )
        .with_running_sums(cumulative="_amount")
        .with_group_sums(overall="_amount")
        .rows.drop("_amount")
    )
    hot_result_df = (
        SkewAwareGrouping.measure(hot_df, *grouping.keys, "_step")
        .join_groups(hot_df, sums_df)
        .drop("_step")
    )
    regular_df = rows.where(f"NOT {grouping.is_hot}")
    return with_cumulative_sum(
        regular_df, SkewAwareGrouping(grouping.keys), order, value
    ).unionByName(hot_result_df)
