"""Ingest branch office CSV exports into one typed table and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.expressions import derive, literal
from duebook.operators.grouping import join_lookup
from duebook.operators.top import latest_per_key
from duebook.schema import EXPORT_LINE_SCHEMA, TYPED_INVOICE_SCHEMA
from duebook.sources.batch_tables import BatchLog
from duebook.sources.branch_exports import check_headers, parse_records

_RECORD_SCHEMA = (
    EXPORT_LINE_SCHEMA
    | TYPED_INVOICE_SCHEMA
    | {"reason": "string", "outcome": "string"}
)
_FILE_SCHEMA = {
    "file_name": "string",
    "is_valid": "boolean",
    "missing_columns": "string",
    "load_name": "string",
}


class ExportIngestor:
    """Incrementally loads exports into a folder.

    Files are identified by name. An accepted file is never reloaded, while a rejected file
    can be corrected and resubmitted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._records = BatchLog(spark, f"{folder}/records", _RECORD_SCHEMA)
        self._files = BatchLog(spark, f"{folder}/files", _FILE_SCHEMA)

    def load(self, lines: DataFrame) -> None:
        """Load lines from files not yet accepted. An interrupted load is not visible to readers.

        A single pass parses the lines and writes both the accepted and the quarantined records.
        """
        committed_batches = self._files.batches()
        if committed_batches:
            accepted_files = self._files.read().where("is_valid").select("file_name")
            lines = join_lookup(lines, accepted_files, ["file_name"], "left_anti")
        batch_id = f"{len(committed_batches):08d}"
        outcome = "IF(reason IS NULL, 'accepted', 'quarantined')"
        records = derive(parse_records(lines), outcome=outcome)
        self._records.write(batch_id, records, partition_by=["outcome"])
        self._files.write(
            batch_id, derive(check_headers(lines), load_name=literal(batch_id))
        )

    def invoices(self) -> DataFrame:
        """Return the accepted records with their source file name and line number."""
        return self._loaded("accepted").selectExpr(
            "file_name", "line_no", *TYPED_INVOICE_SCHEMA
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their raw text and rejection reason."""
        return self._loaded("quarantined").select(*EXPORT_LINE_SCHEMA, "reason")

    def rejected_files(self) -> DataFrame:
        """Return files whose latest load failed header validation, with their missing columns."""
        latest = latest_per_key(self._files.read(), ["file_name"], ["load_name"])
        return latest.where("NOT is_valid").select("file_name", "missing_columns")

    def _loaded(self, outcome: str) -> DataFrame:
        return self._records.read(self._files.batches()).where(
            f"outcome = {literal(outcome)}"
        )
