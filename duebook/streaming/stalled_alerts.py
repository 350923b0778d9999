"""Alert on invoices that stay Blocked or In Review for too long."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from duebook.changes.feed import CHANGE_ORDER
from duebook.changes.history import build_status_intervals
from duebook.enrichment.rules import HOLD_LIMIT_DAYS, IS_HELD
from duebook.functions.expressions import derive, first_match, literal
from duebook.operators.grouping import join_lookup
from duebook.schema import INVOICE_CHANGE_SCHEMA, select_fields
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.batch_tables import BatchLog, Clustering, UpsertTable
from duebook.sources.scratch import reusable
from duebook.streaming.job import MicroBatchJob

_STATUS_CHANGE_SCHEMA = select_fields(
    INVOICE_CHANGE_SCHEMA, "invoice_num", *CHANGE_ORDER, "change_type", "status"
)
_ALERT_SCHEMA = select_fields(
    INVOICE_CHANGE_SCHEMA, "update_id", "invoice_num", "status"
) | dict.fromkeys(("held_since", "alert_at", "released_at"), "timestamp_ntz")
_INVOICE_CLUSTERING = Clustering.by_key("invoice_num")
_ALERT_INTERVAL_SECONDS = 3600


class StalledAlertStream(MicroBatchJob):
    """Consumes the change feed and stores each invoice hold with the time its alert is due.

    Alerts therefore fire on elapsed time, without needing another change. Each micro-batch recomputes
    the holds of the invoices it affects, so a late-arriving change can shorten, split or extend a hold.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ):
        super().__init__(spark, folder, settings)
        self._statuses = BatchLog(
            spark, f"{folder}/statuses", _STATUS_CHANGE_SCHEMA, _INVOICE_CLUSTERING
        )
        self._holds = UpsertTable(
            spark,
            f"{folder}/holds",
            _ALERT_SCHEMA | {"revision": "string"},
            key="update_id",
            sequence=["revision", "alert_at"],
        )
        self._issued = BatchLog(
            spark, f"{folder}/alerts", _ALERT_SCHEMA, Clustering("update_id")
        )

    def process(self, batch: DataFrame, name: str) -> None:
        self._statuses.combine(before=name)
        batch_changes = self._statuses.append(
            name, batch.select(*_STATUS_CHANGE_SCHEMA).distinct()
        )
        affected_invoices = batch_changes.select("invoice_num").distinct()
        partition_history = self._statuses.read(
            partitions=_INVOICE_CLUSTERING.partitions_of(batch_changes)
        )
        history = reusable(
            join_lookup(
                partition_history, affected_invoices, ["invoice_num"], "left_semi"
            )
        )
        hold_limit = first_match(
            (f"status = {literal(status)}", f"INTERVAL {days} DAYS")
            for status, days in HOLD_LIMIT_DAYS.items()
        )
        holds = derive(
            build_status_intervals(history).where(IS_HELD),
            held_since="started_at",
            alert_at=f"started_at + {hold_limit}",
            released_at="ended_at",
        )
        # A change that no longer starts a hold is left with only its tombstone, which retracts the alert.
        tombstones = history.where(IS_HELD).select("update_id")
        hold_updates = holds.unionByName(tombstones, allowMissingColumns=True)
        self._holds.merge(name, derive(hold_updates, revision=literal(name)))

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return the alerts due before ``now`` (UTC), based on the changes made before that time."""
        as_of = literal(now or datetime.now(UTC).replace(tzinfo=None))
        released_at_expr = f"IF(released_at < {as_of}, released_at, NULL)"
        holds = derive(self._holds.read(), released_at=released_at_expr)
        return holds.where(f"alert_at < coalesce(released_at, {as_of})").select(
            *_ALERT_SCHEMA
        )

    def issue(self, now: datetime | None = None) -> DataFrame:
        """Append each due alert to the ``alerts`` table exactly once, and return the new alerts.

        The table is an append-only log of sent alerts, so late-arriving changes never remove one.
        """
        self._issued.combine()
        unsent_alerts = self.read(now).join(
            self._issued.read(), "update_id", "left_anti"
        )
        return self._issued.append(f"{self._issued.version:012d}", unsent_alerts)

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Run the query, issuing alerts hourly and on termination, and return the final batch of alerts."""
        query = self.start(stream, every)
        while not query.awaitTermination(_ALERT_INTERVAL_SECONDS):
            self.issue()
        return self.issue()
