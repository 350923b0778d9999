"""Persisted invoice table, updated incrementally from the change feed."""

import logging

from pyspark.sql import DataFrame, SparkSession

from duebook.changes.feed import CHANGE_ORDER, IS_DELETE
from duebook.functions.dates import month_start
from duebook.functions.expressions import derive, literal, aliased_columns
from duebook.schema import INVOICE_SCHEMA, INVOICE_CHANGE_SCHEMA
from duebook.sources.batch_tables import UpsertTable

log = logging.getLogger(__name__)


class InvoiceTable:
    """Upserts changes into an initial export, keeping the latest per invoice number by event time.

    Late, duplicate and out-of-order batches all produce the same table, and an older change never
    restores a deleted invoice. Merge cost scales with batch size, not table size.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(
            spark, folder, INVOICE_CHANGE_SCHEMA, "invoice_num", CHANGE_ORDER
        )

    def load(self, export: DataFrame) -> None:
        """Load the initial export unless one exists. Without one, the table starts empty."""
        self._table.load(export)

    def merge(self, batch_id: str, changes: DataFrame) -> None:
        """Merge one batch atomically, skipping it if ``batch_id`` has already been merged."""
        self._table.merge(batch_id, changes)

    def merge_by_month(self, changes: DataFrame) -> list[str]:
        """Merge one batch per calendar month of ``sent_at`` and return the newly merged batch IDs.

        Each batch ID ends with a checksum of the month's changes, so a restart skips months that
        are already merged but reprocesses any month that has since received more changes.
        """
        changes_with_month = derive(changes, month_sent=month_start("date(sent_at)"))
        checksum_expr = "sum(CAST(xxhash64(update_id) AS decimal(20,0)))"
        month_checksums = (
            changes_with_month.groupBy("month_sent")
            .agg(*aliased_columns(checksum=checksum_expr))
            .collect()
        )
        month_by_batch_id = {
            f"{month:%Y-%m}-{int(checksum) % 2**64:016x}": month
            for month, checksum in month_checksums
        }
        pending_ids = sorted(
            batch_id for batch_id in month_by_batch_id if not self._table.has(batch_id)
        )
        for batch_id in pending_ids:
            self.merge(
                batch_id,
                changes_with_month.where(
                    f"month_sent = {literal(month_by_batch_id[batch_id])}"
                ),
            )
            log.info("Merged batch %s", batch_id)
        return pending_ids

    def with_last_change(self) -> DataFrame:
        """Return the current invoices with the ID and timestamps of their latest change, if any."""
        return self._table.read().where(f"NOT {IS_DELETE}")

    def read(self) -> DataFrame:
        """Return the current invoices with ``last_update_id``, which is null if never updated."""
        return self.with_last_change().selectExpr(
            *INVOICE_SCHEMA, "update_id AS last_update_id"
        )
