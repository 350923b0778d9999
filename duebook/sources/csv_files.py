"""Read and write invoice CSV files. Strings round-trip unchanged, except that empty strings become null."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, inline

from duebook import schema
from duebook.functions.expressions import derive, identifier, literal
from duebook.sizing import estimate_size_bytes, max_split_bytes
from duebook.sources.csv_records import read_records
from duebook.sources.filesystem import Location

# RFC 4180. Spark's own defaults would trim fields and treat a backslash as an escape.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keeps each file of enriched invoices below 100 MB, small enough for one task or a spreadsheet.
_ROWS_PER_FILE = 200_000

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header and line ending.

    Columns are matched by name, and those not in ``column_types`` remain strings. A malformed
    record or amount fails the read, while other values that cannot be cast become null.

    Fields may contain line breaks, and large files are still read in parallel. If each record is
    known to be one line, ``multiline=False`` skips record boundary detection.
    """
    options = (
        {"multiLine": True, "lineSep": _detect_line_ending(spark, path)}
        if multiline
        else {}
    )
    raw_df = spark.read.csv(
        path, **_CSV_OPTIONS, **options, enforceSchema=False, mode="FAILFAST"
    )
    if multiline and _has_large_file(raw_df, path):
        raw_df = _parse_records(read_records(spark, path), raw_df.columns)
    columns_to_cast = [
        name for name in raw_df.columns if column_types.get(name, "string") != "string"
    ]
    return derive(
        raw_df,
        **{name: _cast_or_raise(name, column_types[name]) for name in columns_to_cast},
    )


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    """Return the header's line ending. Spark's auto-detection would also rewrite CRLF inside quotes."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def _has_large_file(df: DataFrame, path: str) -> bool:
    """Return whether any file exceeds the max split size. Spark's multiline reader cannot split files."""
    max_bytes = max_split_bytes(df.sparkSession)
    if estimate_size_bytes(df) <= max_bytes:
        return False
    return (
        not df.sparkSession.read.load(path, "binaryFile")
        .where(f"length > {max_bytes}")
        .isEmpty()
    )


def _parse_records(records: DataFrame, columns: list[str]) -> DataFrame:
    schema_ddl = ", ".join(f"{identifier(name)} string" for name in columns)
    options = {name: str(value) for name, value in _CSV_OPTIONS.items()} | {
        "mode": "FAILFAST"
    }
    parsed = records.select(
        "line_no", from_csv("text", schema_ddl, options).alias("fields")
    )
    if len(parsed.where("line_no = 1").distinct().take(2)) > 1:
        raise ValueError("The files do not all have the same header.")
    return parsed.where("line_no > 1").select(inline(array("fields")))


def _cast_or_raise(name: str, sql_type: str) -> str:
    cast_expr = f"try_cast({name} AS {sql_type})"
    if not sql_type.startswith("decimal"):
        return cast_expr
    error_expr = f"raise_error({literal(f'{name} is not an amount: ')} || {name})"
    return f"IF({name} IS NULL, NULL, coalesce({cast_expr}, {error_expr}))"


def read_invoice_csv(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read a raw invoice export, leaving its dates as strings.

    Raises:
        ValueError: If required columns are missing. Only the header has been read at that point.
    """
    invoices = read_csv(spark, path, schema.INVOICE_SCHEMA, multiline)
    schema.require_columns(invoices.columns)
    return invoices


def read_enriched_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of the enrichment job and restore its column types.

    Raises:
        FileNotFoundError: If the path does not exist.
        ValueError: If required or derived columns are missing.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(
            f"No enriched invoices at {path}. Run the enrichment job first."
        )
    enriched = read_csv(spark, path, schema.ENRICHED_INVOICE_SCHEMA)
    schema.require_columns(
        enriched.columns, [*schema.REQUIRED_COLUMNS, *schema.DERIVED_SCHEMA]
    )
    return enriched


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a folder of CSV files with headers and ISO dates, overwriting any previous output.

    Sort order is preserved when the files are read in file name order. ``compressed`` enables
    gzip, which is intended for files that only ``read_csv`` will open.

    Raises:
        ValueError: If the path contains anything other than a previously written table.
    """
    Location(df.sparkSession, path).require_replaceable()
    writer = df.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
    if compressed:
        writer = writer.options(**_FAST_GZIP_OPTIONS)
    writer.csv(path, mode="overwrite", emptyValue="", **_CSV_OPTIONS)
