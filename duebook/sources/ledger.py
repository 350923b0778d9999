"""Read the ledger, a folder with one Parquet table per accounts-payable record type."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duebook import schema
from duebook.functions.expressions import derive
from duebook.sources.csv_files import read_invoice_csv
from duebook.sources.filesystem import Location


def read_invoices(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a raw invoice export as Parquet if the path ends in ``.parquet``, otherwise as CSV.

    Raises:
        ValueError: If required columns are missing.
    """
    if not path.rstrip("/").endswith(".parquet"):
        return read_invoice_csv(spark, path, multiline)
    invoices = spark.read.parquet(path)
    schema.require_columns(invoices.columns)
    amount_casts = {
        name: f"CAST({name} AS {schema.MONEY_TYPE})" for name in schema.AMOUNT_COLUMNS
    }
    return derive(invoices, **amount_casts)


@dataclass(frozen=True)
class Ledger:
    """Reads ``<folder>/<table>.parquet`` (a file or folder) using the schemas in ``duebook.schema``."""

    spark: SparkSession
    folder: str

    @property
    def invoices(self) -> DataFrame:
        """The raw invoice export, with its dates as strings."""
        return self._read("ap_invoices")

    @property
    def export(self) -> DataFrame:
        """The invoice table with all its source columns, which must include the required ones."""
        return read_invoices(self.spark, self._path("ap_invoices"))

    @property
    def changes(self) -> DataFrame:
        """The change feed of inserts, updates and deletes since the export."""
        return self._read("ap_invoice_updates")

    @property
    def payments(self) -> DataFrame:
        """Payments cleared by the bank."""
        return self._read("ap_payments")

    @property
    def vendors(self) -> DataFrame:
        """The vendor master, one row per vendor number."""
        return self._read("ap_vendor_master")

    @property
    def purchase_orders(self) -> DataFrame:
        """Approved purchase orders, one row per order number."""
        return self._read("ap_purchase_orders")

    @property
    def market_rates(self) -> DataFrame:
        """Daily exchange rates, with gaps."""
        return self._read("ap_fx_rates")

    @property
    def export_lines(self) -> DataFrame:
        """The branch offices' CSV exports, one row per line of text."""
        return self._read("ap_export_lines")

    def check_layouts(self) -> None:
        """Raise a ``ValueError`` if a table is missing columns, which would otherwise be read as null."""
        for table, table_schema in schema.TABLE_SCHEMAS.items():
            if Location(self.spark, path := self._path(table)).exists():
                schema.require_columns(
                    self.spark.read.parquet(path).columns, table_schema, path
                )

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(
            schema.to_ddl(schema.TABLE_SCHEMAS[table])
        ).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
