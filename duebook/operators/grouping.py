"""Finding hot keys, and joining and aggregating around them.

Adaptive execution does not split a window partition, nor a join whose other side comes straight
from an aggregate. So the keys that would overload a task are found beforehand, from a sample of
the key columns, and only their rows take the slower, spread-out path. The sample decides how work
is divided and has no bearing on any result.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from duebook.functions.expressions import derive, first_match, aliased_columns, is_in
from duebook.sizing import (
    fits_broadcast,
    is_small,
    row_spreader,
    shuffle_partitions,
    task_rows,
)

_SAMPLED_ROWS_PER_TASK = 100
_SALTS_PER_PARTITION = 4
_SALT_TIER_STEP = 8


@dataclass(frozen=True)
class SkewAwareGrouping:
    """A way of grouping rows, and which of its groups are too large for one task.

    Attributes:
        keys: The key columns. Without any, all rows form one group.
        hot: For the hash of each large group's key, how many partitions its rows would fill.
        hot_rows: An estimate of the rows in all those groups.
    """

    keys: tuple[str, ...]
    hot: Mapping[int, float] = field(default_factory=dict)
    hot_rows: int = 0

    @classmethod
    def measure(cls, rows: DataFrame, *keys: str) -> Self:
        """Find the keys with more than a task's worth of rows and a partition's share of them.

        This runs one job unless the input is small, so pass rows that are cheap to scan. The result
        also serves for anything derived from them. By definition there are fewer hot keys than
        shuffle partitions, which bounds what is collected.
        """
        if is_small(rows):
            return cls(keys)
        limit = task_rows(rows.sparkSession)
        partitions = shuffle_partitions(rows.sparkSession)
        rate = min(1.0, _SAMPLED_ROWS_PER_TASK / limit)
        sample = rows.sample(rate, seed=0).select(
            *aliased_columns(key_hash=cls(keys)._key_hash)
        )
        large = sample.rollup("key_hash").count().where(col("count") > limit * rate)
        sizes = dict(large.orderBy(desc("count")).take(partitions + 1))
        fair_share = sizes.pop(None, 0) / partitions
        hot = {key_hash: size for key_hash, size in sizes.items() if size > fair_share}
        loads = {key_hash: size / fair_share for key_hash, size in hot.items()}
        return cls(keys, loads, round(sum(hot.values()) / rate))

    @property
    def is_hot(self) -> str:
        """The condition that a row belongs to a hot group."""
        return is_in(self._key_hash, self.hot) if self.hot else "false"

    @property
    def partition_clause(self) -> str:
        """The ``PARTITION BY`` clause of a window over whole groups."""
        return f"PARTITION BY {', '.join(self.keys)}" if self.keys else ""

    @property
    def as_one_value(self) -> str:
        """The keys as a struct, which is never null, so that a join on it keeps null keys."""
        return f"struct({', '.join(self.keys) or 0})"

    @property
    def _key_hash(self) -> str:
        return f"xxhash64({', '.join(self.keys) or 0})"

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows on the keys to a table that has few rows per key, however large it is.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys match nothing.
        """
        return self._salted_join(rows, lookup, list(self.keys), how)

    def join_groups(self, rows: DataFrame, groups: DataFrame) -> DataFrame:
        """Add to each row the columns of its group's row. Here null is a key like any other."""
        # Structs are slow to sort. With the hash in front, most comparisons are of two numbers.
        group = {"_group_hash": self._key_hash, "_group": self.as_one_value}
        keyed_rows = derive(rows, **group)
        keyed_groups = derive(groups, **group)
        return self._salted_join(keyed_rows, keyed_groups, list(group), "inner").drop(
            *group
        )

    def with_aggregates(self, rows: DataFrame, **aggregates: str) -> DataFrame:
        """Add to each row single aggregate calls, like ``count(*)``, over its whole group."""
        if self.hot:
            return self.join_groups(
                rows, rows.groupBy(*self.keys).agg(*aliased_columns(**aggregates))
            )
        over = f"OVER ({self.partition_clause})"
        return derive(
            rows, **{name: f"{call} {over}" for name, call in aggregates.items()}
        )

    def _salted_join(
        self, rows: DataFrame, lookup: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        if self.hot:
            salts = self._salt_count()
            rows = derive(rows, _salt=f"int({row_spreader(rows)} % {salts})")
            lookup = derive(lookup, _salt=f"explode(sequence(0, {salts} - 1))")
            on = [*on, "_salt"]
        repeated = [key for key in self.keys if key not in on]
        return rows.join(lookup.drop(*repeated), on, how).drop("_salt")

    def _salt_count(self) -> str:
        """Over how many salts a row's key is spread: 1 unless it is hot, else by its load.

        That keeps the copies of lookup rows in proportion to the partitions, however many keys are
        hot. Counts are rounded up to a few tiers, so that a row needs only a few set lookups.
        """
        tiers = defaultdict(list)
        for key_hash, load in self.hot.items():
            tier = math.ceil(math.log(_SALTS_PER_PARTITION * load, _SALT_TIER_STEP))
            tiers[_SALT_TIER_STEP**tier].append(key_hash)
        cases = [
            (is_in(self._key_hash, hashes), str(salts))
            for salts, hashes in tiers.items()
        ]
        return first_match(cases, otherwise="1")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``Grouping.join``, but looks for hot keys only if the lookup cannot be broadcast."""
    if is_small(rows) or fits_broadcast(lookup):
        return rows.join(lookup, list(keys), how)
    return SkewAwareGrouping.measure(rows, *keys).join(rows, lookup, how)


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """An inner join in which a key may be hot on either side. That side's rows are spread."""
    on_left = SkewAwareGrouping.measure(left, *keys)
    if not on_left.hot:
        return join_lookup(right, left, keys)
    hot = on_left.is_hot
    ordinary = f"NOT {on_left.is_hot}"
    spread = on_left.join(left.where(hot), right.where(hot))
    return join_lookup(right.where(ordinary), left.where(ordinary), keys).unionByName(
        spread
    )
