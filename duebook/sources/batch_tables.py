"""Crash-safe Parquet tables that are written incrementally in batches.

Each batch has its own folder and is committed only once a version manifest lists it. Readers never
see a partial batch, and batch writes are idempotent. A table supports one writer at a time.

Older batches are compacted into larger ones, partitioned by the table's lookup key. The replaced
batches are retired: no longer listed or read. Cleaning up their files is left to the table's
owner, since readers of an earlier version may still need them.
"""

import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.expressions import derive, create_empty_df, is_in
from duebook.operators.grouping import join_lookup
from duebook.operators.sieve import join_sparse
from duebook.operators.top import latest_per_key
from duebook.schema import to_ddl
from duebook.sources.filesystem import Location

_PARTITION_COLUMN = "part"
_COMPACTED_SUFFIX = "-combined"
_KEY_BUCKETS = 16


@dataclass(frozen=True)
class Clustering:
    """Storage layout for large batches: partitioned by ``partition`` and sorted by ``order``.

    ``partition`` must be a non-null, low-cardinality integer expression.
    """

    order: str
    partition: str = "0"

    @classmethod
    def by_key(cls, key: str) -> Self:
        """Create a clustering for key lookups, hash-bucketed and sorted by ``key``."""
        return cls(key, f"pmod(xxhash64({key}), {_KEY_BUCKETS})")

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of the given rows."""
        return {row[0] for row in rows.selectExpr(self.partition).distinct().collect()}


class BatchLog:
    """An append-only table of named batches. Batch names must sort in write order."""

    COMBINE_EVERY = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Mapping[str, str],
        clustering: Clustering | None = None,
    ):
        self._spark = spark
        self._path = path
        self._layout = schema
        self._clustering = clustering
        self._versions = _VersionLog(Location(spark, path) / "_versions")
        self._retired = Location(spark, path) / "_retired"

    @property
    def version(self) -> int:
        """The table version, which increases with every commit."""
        return self._versions.latest()[0]

    def batches(self) -> list[str]:
        """Return the names of the active batches, oldest first."""
        return sorted(self._versions.latest()[1])

    def has(self, name: str) -> bool:
        """Return whether a batch with this name was ever committed."""
        return (
            name in self.batches()
            or (self._retired / _validate_batch_name(name)).exists()
        )

    def retired_folders(self) -> list[str]:
        """Return the batch folders that the table no longer references."""
        return sorted(
            map(self._folder, set(self._retired.children()) - set(self.batches()))
        )

    def append(self, name: str, rows: DataFrame, **options) -> DataFrame:
        """Write the batch unless it is already committed, and return its stored rows."""
        if not self.has(name):
            self.write(name, rows, **options)
        return self.read([name])

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        clustered: bool = False,
        replaces: Collection[str] = (),
        widen: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write a batch and retire those it replaces. Missing columns are filled with nulls.

        ``widen`` adds row-level columns after clustering, so that they are not shuffled.
        """
        rows = rows if widen else self._in_layout(rows)
        if clustered:
            rows = derive(rows, **{_PARTITION_COLUMN: self._clustering.partition}).hint(
                "rebalance", _PARTITION_COLUMN
            )
            rows = rows.sortWithinPartitions(_PARTITION_COLUMN, self._clustering.order)
            partition_by = [_PARTITION_COLUMN]
        if widen:
            rows = self._in_layout(
                widen(rows), extra=[_PARTITION_COLUMN] if clustered else []
            )
        rows.write.partitionBy(*partition_by).parquet(
            self._folder(name), mode="overwrite"
        )
        self._commit({name: clustered}, replaces)

    def retire(self, names: Collection[str]) -> None:
        """Remove batches from the table without deleting their files."""
        self._commit({}, names)

    def combine(
        self,
        before: str | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact each level that has at least ``COMBINE_EVERY`` batches into a single batch.

        If ``before`` is given, only earlier batches are considered. Tiered compaction keeps the
        batch count and write amplification logarithmic in the number of batches written.
        """
        names = [name for name in self.batches() if before is None or name < before]
        for _, level_batches in groupby(
            sorted(names, key=_compaction_level), key=_compaction_level
        ):
            if len(level_batches := list(level_batches)) >= self.COMBINE_EVERY:
                rows = (
                    condense(self.read(level_batches))
                    if condense
                    else self.read(level_batches)
                )
                self.write(
                    level_batches[-1] + _COMPACTED_SUFFIX,
                    rows,
                    clustered=True,
                    replaces=level_batches,
                )

    def read(
        self,
        names: Sequence[str] | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the named batches (default: all). ``partitions`` prunes only clustered batches."""
        clustered_by_batch = self._versions.latest()[1]
        names = list(clustered_by_batch) if names is None else names
        scans = []
        if unclustered_batches := [
            name for name in names if not clustered_by_batch.get(name)
        ]:
            scans.append(self._scan(unclustered_batches))
        if clustered_batches := [
            name for name in names if clustered_by_batch.get(name)
        ]:
            partition_filter = (
                "true"
                if partitions is None
                else is_in(_PARTITION_COLUMN, sorted(partitions))
            )
            scans.append(
                self._scan(
                    clustered_batches, {_PARTITION_COLUMN: "bigint"}, partition_filter
                )
            )
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_empty_df(self._spark, self._layout)
        )

    def before(self, name: str) -> DataFrame:
        """Read all batches that precede ``name``."""
        return self.read([batch for batch in self.batches() if batch < name])

    def through(self, name: str) -> DataFrame:
        """Read all batches up to and including ``name``, whether compacted or not."""
        names = [
            batch
            for batch in self.batches()
            if batch.replace(_COMPACTED_SUFFIX, "") <= name
        ]
        return self.read(names)

    def _in_layout(self, rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
        input_columns = set(rows.columns)
        cast_exprs = [
            f"CAST({column if column in input_columns else 'NULL'} AS {sql_type}) AS {column}"
            for column, sql_type in self._layout.items()
        ]
        return rows.selectExpr(*cast_exprs, *extra)

    def _scan(
        self,
        names: Sequence[str],
        extra: Mapping[str, str] | None = None,
        condition: str = "true",
    ) -> DataFrame:
        reader = self._spark.read.schema(to_ddl({**self._layout, **(extra or {})}))
        rows = reader.option("basePath", self._path).parquet(*map(self._folder, names))
        return rows.where(condition).selectExpr(*self._layout)

    def _commit(self, added: Mapping[str, bool], retired: Collection[str]) -> None:
        for name in retired:
            (self._retired / name).touch()
        active = self._versions.latest()[1]
        self._versions.add(
            {name: active[name] for name in active if name not in retired} | added
        )

    def _folder(self, name: str) -> str:
        return f"{self._path}/batch={_validate_batch_name(name)}"


class _VersionLog:
    """Numbered manifests, each listing a version's active batches and whether they are clustered.

    A hint file points to a recent version, so finding the latest needs no directory listing.
    """

    def __init__(self, folder: Location):
        self._folder, self._hint = folder, folder / "hint"
        version_hint = self._hint.read_text()
        self._number = int(version_hint) - 1 if version_hint.isdigit() else 0
        self._batches = {}

    def latest(self) -> tuple[int, dict[str, bool]]:
        # A manifest truncated by an interrupted write has no closing brace and will be overwritten.
        while (
            manifest_json := (self._folder / str(self._number + 1)).read_text()
        ).endswith("}"):
            self._number, self._batches = self._number + 1, json.loads(manifest_json)
        return self._number, self._batches

    def add(self, batches: Mapping[str, bool]) -> None:
        next_version = str(self.latest()[0] + 1)
        (self._folder / next_version).write_text(json.dumps(batches))
        self._hint.write_text(next_version)


def _validate_batch_name(name: str) -> str:
    if not re.fullmatch(r"[\w-]+", name):
        raise ValueError(
            f"A batch name may hold only letters, digits, _ and -, not {name!r}."
        )
    return name


def _compaction_level(name: str) -> int:
    return name.count(_COMPACTED_SUFFIX)


class UpsertTable:
    """A merge-on-read table of base rows and upserts, keeping the highest sequence for each key.

    A merge writes only the incoming rows, regardless of table size. Upserts are applied at read
    time, so they may arrive out of order. An upsert replaces all initially loaded rows with its
    key. To delete a key, merge a tombstone and filter it out on read: the tombstone must be kept
    so that older rows do not reappear.

    Once the upserts reach half the base row count, they are compacted into the base. All rows for
    a key must map to the same clustering partition, which by default is a hash bucket of the key.
    """

    _FOLDED = "-folded"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Mapping[str, str],
        key: str,
        sequence: Sequence[str],
        clustering: Clustering | None = None,
    ):
        self._key, self._sequence = key, sequence
        self._clustering = clustering or Clustering.by_key(key)
        self._base = BatchLog(spark, f"{path}/base", schema, self._clustering)
        self._merged = BatchLog(spark, f"{path}/merged", schema, self._clustering)

    @property
    def is_loaded(self) -> bool:
        """Whether the table has a base batch."""
        return bool(self._base.batches())

    @property
    def version(self) -> int:
        """The table version, which increases with every merge."""
        return self._merged.version

    def load(
        self, rows: DataFrame, widen: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Run the initial load unless a base already exists. Keys may be duplicated or null."""
        if not self.is_loaded:
            self._base.write("loaded", rows, clustered=True, widen=widen)

    def has(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been merged."""
        return self._merged.has(batch_name)

    def retired_folders(self) -> list[str]:
        """Return the batch folders that the table no longer references."""
        return self._base.retired_folders() + self._merged.retired_folders()

    def merge(self, batch_name: str, rows: DataFrame) -> None:
        """Upsert a batch of rows, unless a batch with this name has already been merged."""
        if self.has(batch_name):
            return
        self._merged.write(batch_name, self._winners(rows))
        previous_version = self.version
        self._merged.combine(condense=self._winners)
        if (
            self.version > previous_version
            and 2 * self._merged.read().count() >= self._base.read().count()
        ):
            # A crash between the write and the retire is safe: reapplying upserts is idempotent.
            base_name = f"{self.version}{self._FOLDED}"
            self._base.write(
                base_name, self.read(), clustered=True, replaces=self._base.batches()
            )
            self._merged.retire(self._merged.batches())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``keys``, which must be distinct."""
        if keys is None:
            return self._overlay(self._base.read(), self._merged.read())
        partitions = self._clustering.partitions_of(keys)
        base, upserts = (
            join_lookup(
                batch_log.read(partitions=partitions), keys, [self._key], "left_semi"
            )
            for batch_log in (self._base, self._merged)
        )
        return self._overlay(base, upserts)

    def read_partitions(self, partitions: Collection[int]) -> DataFrame:
        """Read the current rows in the given partitions."""
        partition_filter = is_in(self._clustering.partition, sorted(partitions))
        upserts = self._merged.read(partitions=partitions).where(partition_filter)
        return self._overlay(self._base.read(partitions=partitions), upserts)

    def _overlay(self, base: DataFrame, upserts: DataFrame) -> DataFrame:
        if not self._merged.batches():
            return base
        if not self.is_loaded:
            return self._winners(upserts)
        changed_keys = upserts.select(self._key)
        unchanged_rows = join_sparse(base, changed_keys, [self._key], "left_anti")
        if self._base.batches()[0].endswith(self._FOLDED):
            compacted_upserts = base.where(f"{self._sequence[0]} IS NOT NULL")
            upserts = upserts.unionByName(
                join_lookup(compacted_upserts, changed_keys, [self._key], "left_semi")
            )
        return self._winners(upserts).unionByName(unchanged_rows)

    def _winners(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, [self._key], self._sequence)
