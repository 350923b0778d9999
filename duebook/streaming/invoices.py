"""Streaming jobs that maintain invoice tables by enriching new exports or applying the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from duebook.enrichment.enrich import enrich_rows
from duebook.enrichment.rules import convert_to_usd
from duebook.functions.expressions import derive
from duebook.functions.money import balance
from duebook.plans.invoice_table import InvoiceTable
from duebook.schema import (
    ENRICHED_INVOICE_SCHEMA,
    INVOICE_SCHEMA,
    to_ddl,
    require_columns,
)
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.streaming.job import MicroBatchJob, StreamingJob

_CROSS_ROW_COLUMNS = {
    "duplicate_risk_flag",
    "is_exception",
    "issue_type",
    "urgency_level",
    "urgency_sort",
}


class EnrichmentStream(StreamingJob):
    """Enriches raw invoices as they arrive, and appends each to a table exactly once.

    The duplicate flag and exception columns are omitted because a later file could change them.
    """

    INBOX_LAYOUT = INVOICE_SCHEMA

    def read(self) -> DataFrame:
        """Return the enriched invoices from all committed micro-batches."""
        output_schema = {
            name: t
            for name, t in ENRICHED_INVOICE_SCHEMA.items()
            if name not in _CROSS_ROW_COLUMNS
        }
        return self._spark.read.schema(to_ddl(output_schema)).parquet(
            f"{self._folder}/invoices"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        require_columns(stream.columns)
        writer = enrich_rows(stream, self._settings).writeStream
        return writer.format("parquet").option("path", f"{self._folder}/invoices")


class UpsertStream(MicroBatchJob):
    """Merges a stream of changes into an invoice table."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ):
        super().__init__(spark, folder, settings)
        self._table = InvoiceTable(spark, f"{folder}/invoices")

    def load(self, export: DataFrame) -> None:
        """Load the initial export, unless one is already loaded. Without one, the table starts empty."""
        self._table.load(export)

    def process(self, batch: DataFrame, name: str) -> None:
        self._table.merge(name, batch)

    def read(self) -> DataFrame:
        """Return each current invoice with its latest change and its ``balance_usd``."""
        usd_invoices = convert_to_usd(self._table.with_last_change(), self._settings)
        return derive(
            usd_invoices, balance_usd=balance("invoice_amount_usd", "amount_paid_usd")
        )
