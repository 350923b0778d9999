"""A persisted table of enriched invoices, updated incrementally from a change feed."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from duebook.changes.feed import CHANGE_ORDER, IS_DELETE, get_latest_changes
from duebook.enrichment.duplicate_risk import POSTING_PERIOD, flag_duplicate_risk
from duebook.enrichment.enrich import recompute_derived_columns
from duebook.enrichment.rules import parse_dates
from duebook.functions.expressions import array_literal, derive, aliased_columns
from duebook.operators.grouping import join_lookup
from duebook.operators.sieve import join_sparse, prefilter_by_keys
from duebook.schema import (
    ENRICHED_INVOICE_SCHEMA,
    INVOICE_SCHEMA,
    INVOICE_CHANGE_SCHEMA,
    select_fields,
    require_columns,
)
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.batch_tables import BatchLog, Clustering, UpsertTable
from duebook.sources.pinned_settings import pin_settings
from duebook.sources.scratch import materialize, reusable, scratch_scope

# Invoice numbers can be duplicated or null, so updates and deletes use a surrogate key.
_METADATA_SCHEMA = {"row_id": "string", "revision": "int", "is_removed": "boolean"}
_TABLE_SCHEMA = (
    ENRICHED_INVOICE_SCHEMA
    | select_fields(INVOICE_CHANGE_SCHEMA, *CHANGE_ORDER)
    | _METADATA_SCHEMA
)
_PASSTHROUGH_COLUMNS = ("row_id", *CHANGE_ORDER, *INVOICE_SCHEMA)
_IDENTITY_COLUMNS = (
    "row_id",
    "invoice_num",
    "vendor_num",
    "posting_date",
    *CHANGE_ORDER,
)
_PERIOD_INDEX_SCHEMA = {"invoice_num": "string", "period": "bigint"}
_INVOICE_CLUSTERING = Clustering.by_key("invoice_num")
_PERIOD_CLUSTERING = Clustering("vendor_num", POSTING_PERIOD)
_PERIOD_OFFSETS = (-1, 0, 1)
_VENDOR_PERIOD_KEYS = ("vendor_num", "period")


class EnrichedTable:
    """Incrementally enriched invoices that always match a full recompute with the same settings.

    A change affects its own row and, through the duplicate check, the vendor's invoices in the 30
    days after its old and new posting dates. Only the surrounding rows are re-sorted, and only rows
    that change are written. Updates with different settings are rejected.

    The table is partitioned by posting period, and a narrow index records every period in which
    each invoice number has appeared. An update therefore reads only the changed periods and those
    adjacent to them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self._table = UpsertTable(
            spark, folder, _TABLE_SCHEMA, "row_id", ["revision"], _PERIOD_CLUSTERING
        )
        self._index = BatchLog(
            spark, f"{folder}/periods", _PERIOD_INDEX_SCHEMA, _INVOICE_CLUSTERING
        )
        self._spark = spark
        self._folder = folder
        self._settings = settings

    @scratch_scope()
    def load(self, export_df: DataFrame) -> None:
        """Enrich and store the initial export, unless the table is already loaded."""
        pin_settings(self._spark, self._folder, self._settings)
        if not self._table.is_loaded:
            require_columns(export_df.columns)
            parsed_df = parse_dates(export_df, self._settings)
            self._add_to_index(parsed_df, clustered=True)
            self._table.load(
                flag_duplicate_risk(parsed_df, narrow=True), widen=self._as_loaded
            )

    def read(self) -> DataFrame:
        """Return the current invoices with all 57 columns."""
        return (
            self._table.read()
            .where("is_removed IS NULL")
            .selectExpr(*ENRICHED_INVOICE_SCHEMA)
        )

    @scratch_scope()
    def apply(self, changes_df: DataFrame) -> None:
        """Apply the changes atomically, ignoring any that are stale or already applied."""
        pin_settings(self._spark, self._folder, self._settings)
        latest_changes_df = materialize(
            parse_dates(get_latest_changes(changes_df), self._settings)
        )
        pruned_df = self._table.read_partitions(self._periods_around(latest_changes_df))
        existing_df = materialize(
            _filter_to_changed_invoices(latest_changes_df, pruned_df).select(
                *_IDENTITY_COLUMNS, "is_removed"
            )
        )
        unapplied_df = derive(
            _filter_unapplied_changes(latest_changes_df, existing_df),
            row_id=f"{POSTING_PERIOD} || ' ' || invoice_num",
        )
        outdated_df = _filter_to_changed_invoices(unapplied_df, existing_df).where(
            "is_removed IS NULL"
        )
        replaced_df = reusable(
            outdated_df.select("row_id", "vendor_num", "posting_date")
        )
        upserts_df = unapplied_df.where(f"NOT {IS_DELETE}").selectExpr(
            *_PASSTHROUGH_COLUMNS
        )
        changed_rows_df = replaced_df.unionByName(upserts_df, allowMissingColumns=True)
        active_df = pruned_df.where("is_removed IS NULL")
        remaining_df = join_sparse(
            active_df, replaced_df.select("row_id"), ["row_id"], "left_anti"
        )
        recomputed_df = recompute_derived_columns(
            _recompute_duplicate_flags(remaining_df, upserts_df, changed_rows_df),
            self._settings,
        )

        # Keep deletes as tombstones to reject older changes. Rows with the same ID are overwritten.
        deletes_df = unapplied_df.where(IS_DELETE).select(*_IDENTITY_COLUMNS)
        obsolete_ids_df = replaced_df.join(unapplied_df, "row_id", "left_anti")
        tombstones_df = derive(
            deletes_df.unionByName(obsolete_ids_df, allowMissingColumns=True),
            is_removed="true",
        )

        self._add_to_index(unapplied_df)
        revision = str(self._table.version)
        updates_df = recomputed_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._table.merge(revision, derive(updates_df, revision=revision))

    def _as_loaded(self, flagged_df: DataFrame) -> DataFrame:
        """Add the derived columns and row IDs for the initial load.

        IDs are generated in the write tasks, so a retry cannot produce duplicates.
        """
        return derive(
            recompute_derived_columns(flagged_df, self._settings),
            row_id="monotonically_increasing_id()",
        )

    def _add_to_index(self, invoices_df: DataFrame, clustered: bool = False) -> None:
        """Record each invoice's posting period in the index.

        Call this before writing the rows. Extra entries left by an interrupted run are harmless.
        """
        self._index.combine()
        entries_df = derive(invoices_df, period=POSTING_PERIOD)
        self._index.write(uuid.uuid4().hex, entries_df, clustered=clustered)

    def _periods_around(self, changes_df: DataFrame) -> set[int]:
        index_df = self._index.read(
            partitions=_INVOICE_CLUSTERING.partitions_of(changes_df)
        )
        previous_periods_df = _filter_to_changed_invoices(changes_df, index_df)
        periods_df = (
            previous_periods_df.select("period")
            .union(changes_df.selectExpr(POSTING_PERIOD))
            .distinct()
        )
        return {
            row.period + offset
            for row in periods_df.collect()
            for offset in _PERIOD_OFFSETS
        }


def _filter_to_changed_invoices(changes_df: DataFrame, df: DataFrame) -> DataFrame:
    return join_sparse(
        df, changes_df.select("invoice_num"), ["invoice_num"], "left_semi"
    )


def _filter_unapplied_changes(
    latest_changes_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the changes that are newer than the last one applied to their invoice number."""
    sequence_expr = f"struct({', '.join(CHANGE_ORDER)})"
    last_applied_df = existing_df.groupBy("invoice_num").agg(
        *aliased_columns(applied=f"max({sequence_expr})")
    )
    stale_df = latest_changes_df.join(last_applied_df, "invoice_num").where(
        f"applied >= {sequence_expr}"
    )
    stale_keys_df = materialize(stale_df.select("invoice_num"))
    if stale_keys_df.isEmpty():
        return latest_changes_df
    return materialize(
        join_sparse(latest_changes_df, stale_keys_df, ["invoice_num"], "left_anti")
    )


def _recompute_duplicate_flags(
    remaining: DataFrame, upserts_df: DataFrame, changed_rows_df: DataFrame
) -> DataFrame:
    """Return the upserted rows with their duplicate flag, plus remaining rows whose flag changed.

    Each period is as long as the duplicate window. A changed period and the following one are
    marked ``is_affected``. Rows from the preceding period, and any false positives from the bitmap
    prefilter, are read only for comparison.
    """
    periods_df = reusable(
        derive(changed_rows_df, step=f"explode({array_literal(_PERIOD_OFFSETS)})")
        .groupBy("vendor_num", *aliased_columns(period=f"{POSTING_PERIOD} + step"))
        .agg(*aliased_columns(is_affected="max(step) >= 0"))
    )
    extra_columns = aliased_columns(
        was_flagged="duplicate_risk_flag", period=POSTING_PERIOD
    )
    candidates_df, _ = prefilter_by_keys(
        remaining.select(*_PASSTHROUGH_COLUMNS, *extra_columns),
        periods_df,
        _VENDOR_PERIOD_KEYS,
    )
    comparison_df = reusable(
        candidates_df.unionByName(upserts_df, allowMissingColumns=True)
    )
    flagged_df = flag_duplicate_risk(comparison_df, narrow=True)
    flag_changed_df = flagged_df.where("was_flagged != duplicate_risk_flag")
    flag_updates_df = join_lookup(
        flag_changed_df,
        periods_df.where("is_affected"),
        _VENDOR_PERIOD_KEYS,
        "left_semi",
    )
    return flagged_df.where("was_flagged IS NULL").unionByName(flag_updates_df)
