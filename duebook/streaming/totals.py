"""Streaming jobs that maintain incremental aggregates over the change feed."""

from pyspark.sql import DataFrame, SparkSession

from duebook.changes.feed import CHANGE_ORDER, IS_DELETE, IS_INSERT, get_latest_changes
from duebook.enrichment.rules import age_balances, convert_to_usd, parse_dates
from duebook.functions.expressions import derive, aliased_columns
from duebook.functions.money import total
from duebook.schema import (
    INVOICE_CHANGE_SCHEMA,
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    select_fields,
)
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.batch_tables import BatchLog, Clustering, UpsertTable
from duebook.streaming.job import MicroBatchJob, append_deduplicated, overwrite_once

_CONTRIBUTION_SCHEMA = select_fields(
    INVOICE_CHANGE_SCHEMA, "invoice_num", *CHANGE_ORDER, "cost_center"
) | {
    "is_overdue": "boolean",
    "outstanding_amount_usd": MONEY_TYPE,
}
_EXPOSURE_SCHEMA = {
    "cost_center": "string",
    "overdue_invoices": "bigint",
    "overdue_exposure_usd": MONEY_TOTAL_TYPE,
}
_ACTIVITY_KEY_SCHEMA = {
    "change_date": "date",
    "company_code": "string",
    "status": "string",
}
_ACTIVITY_SCHEMA = _ACTIVITY_KEY_SCHEMA | {
    "change_count": "bigint",
    "new_invoices": "bigint",
    "new_spend_usd": MONEY_TOTAL_TYPE,
}


class OverdueExposureStream(MicroBatchJob):
    """Maintains the overdue invoice count and balance per cost center from a change stream.

    Each invoice's contribution is stored as state. A micro-batch subtracts its invoices' previous
    contributions from the totals and adds the new ones, which avoids a full recomputation.
    """

    _OPENING = "0"

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ):
        super().__init__(spark, folder, settings)
        self._contributions = UpsertTable(
            spark,
            f"{folder}/contributions",
            _CONTRIBUTION_SCHEMA,
            "invoice_num",
            CHANGE_ORDER,
        )
        self._totals = BatchLog(spark, f"{folder}/totals", _EXPOSURE_SCHEMA)

    def load(self, export: DataFrame) -> None:
        """Initialize the totals from an export. Does nothing if totals already exist."""
        self._pin_settings()
        if not self._totals.batches():
            self._contributions.load(self._aged(export).where("is_overdue"))
            self._store_totals(
                self._OPENING, _to_exposure_deltas(self._contributions.read(), 1)
            )

    def process(self, batch: DataFrame, name: str) -> None:
        aged = derive(self._aged(batch), is_overdue=f"is_overdue AND NOT {IS_DELETE}")
        incoming = aged.selectExpr(*_CONTRIBUTION_SCHEMA)
        previous = self._contributions.read(
            keys=incoming.select("invoice_num").distinct()
        )
        latest = get_latest_changes(previous.unionByName(incoming))
        # Write the totals first: they depend on the previous contributions, which the upsert replaces.
        self._store_totals(
            name,
            _to_exposure_deltas(latest, 1).union(_to_exposure_deltas(previous, -1)),
        )
        self._contributions.merge(name, incoming)

    def read(self) -> DataFrame:
        """Return one row per cost center that has overdue invoices."""
        return self._totals.read()

    def _aged(self, invoices: DataFrame) -> DataFrame:
        settings = self._settings
        return age_balances(
            convert_to_usd(parse_dates(invoices, settings), settings), settings
        )

    def _store_totals(self, name: str, deltas: DataFrame) -> None:
        aggregations = aliased_columns(
            overdue_invoices="sum(overdue_invoices)",
            overdue_exposure_usd=total("overdue_exposure_usd"),
        )
        grouped = self._totals.read().union(deltas).groupBy("cost_center")
        overwrite_once(
            self._totals, name, grouped.agg(*aggregations).where("overdue_invoices > 0")
        )


def _to_exposure_deltas(contributions: DataFrame, sign: int) -> DataFrame:
    return contributions.where("is_overdue").selectExpr(
        "cost_center", f"{sign}L", f"{sign} * outstanding_amount_usd"
    )


class DailyActivityStream(MicroBatchJob):
    """Counts inserts and updates per day, company and status from a change stream.

    A change sent more than ``late_after_hours`` after its event time is routed to a late-data table
    instead. Lateness depends only on the change's own timestamps, not on other records received.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        late_after_hours: int = 72,
    ):
        super().__init__(spark, folder, settings)
        clustering = Clustering("update_id")
        counted_schema = {"update_id": "bigint"} | _ACTIVITY_SCHEMA
        self._counted = BatchLog(spark, f"{folder}/counted", counted_schema, clustering)
        self._late = BatchLog(
            spark, f"{folder}/late_changes", INVOICE_CHANGE_SCHEMA, clustering
        )
        self._figures = BatchLog(spark, f"{folder}/daily_figures", _ACTIVITY_SCHEMA)
        self._is_late = f"sent_at > changed_at + INTERVAL {late_after_hours} HOURS"

    def process(self, batch: DataFrame, name: str) -> None:
        append_deduplicated(self._late, name, batch.where(self._is_late), "update_id")
        activity_columns = aliased_columns(
            change_date="date(changed_at)",
            change_count="1",
            new_invoices=f"int({IS_INSERT})",
            new_spend_usd=f"IF({IS_INSERT}, invoice_amount_usd, NULL)",
        )
        on_time_changes = (
            convert_to_usd(batch, self._settings)
            .where(f"NOT ({self._is_late} OR {IS_DELETE})")
            .select("update_id", "company_code", "status", *activity_columns)
        )
        deltas = append_deduplicated(
            self._counted, name, on_time_changes, "update_id"
        ).drop("update_id")
        aggregations = aliased_columns(
            change_count="sum(change_count)",
            new_invoices="sum(new_invoices)",
            new_spend_usd=total("new_spend_usd"),
        )
        combined = self._figures.read().unionByName(deltas)
        overwrite_once(
            self._figures,
            name,
            combined.groupBy(*_ACTIVITY_KEY_SCHEMA).agg(*aggregations),
        )

    def read(self) -> DataFrame:
        """Return the daily metrics, including the most recent days."""
        return self._figures.read()

    def late_changes(self) -> DataFrame:
        """Return the deduplicated late changes with all their columns."""
        return self._late.read()
