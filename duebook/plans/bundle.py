"""Publish a set of reports built from the same invoices, with a manifest of control totals."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from duebook.functions.expressions import create_empty_df, literal, aliased_columns
from duebook.functions.money import total
from duebook.schema import MONEY_TOTAL_TYPE
from duebook.sources.csv_files import read_csv, write_csv
from duebook.sources.scratch import scratch_scope, store

FILE_FORMATS = ("parquet", "csv")

_MANIFEST_SCHEMA = {
    "position": "int",
    "report": "string",
    "title": "string",
    "row_count": "bigint",
    "control_total": MONEY_TOTAL_TYPE,
}


@dataclass(frozen=True)
class Report:
    """A report definition: a transform of enriched invoices, a title and a control total column."""

    build: Callable[[DataFrame], DataFrame]
    title: str
    control_column: str

    @property
    def name(self) -> str:
        return self.build.__name__


def publish_reports(
    enriched: DataFrame,
    reports: Sequence[Report],
    folder: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Write each report to ``<folder>/<name>``, then write and return the manifest.

    Row counts and control totals are computed from the written files rather than the query plans.
    Reports run concurrently so that a small final stage does not leave the cluster idle. The
    manifest is cleared first, so an interrupted run never lists a mix of old and new reports.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"The file format must be one of {FILE_FORMATS}, not {file_format!r}."
        )

    @inheritable_thread_target(enriched.sparkSession)
    def write_report(position: int, report: Report) -> DataFrame:
        written_df = _write(
            lambda: report.build(enriched), f"{folder}/{report.name}", file_format
        )
        manifest_columns = aliased_columns(
            position=str(position),
            report=literal(report.name),
            title=literal(report.title),
            row_count="count(*)",
            control_total=total(report.control_column),
        )
        return written_df.agg(*manifest_columns)

    _write(
        lambda: create_empty_df(enriched.sparkSession, _MANIFEST_SCHEMA),
        f"{folder}/manifest",
        file_format,
    )
    with ThreadPoolExecutor(len(reports)) as pool:
        entries = list(pool.map(write_report, range(1, len(reports) + 1), reports))
    manifest_df = (
        reduce(DataFrame.union, entries).coalesce(1).sortWithinPartitions("position")
    )
    return _write(lambda: manifest_df, f"{folder}/manifest", file_format)


def _write(build: Callable[[], DataFrame], path: str, file_format: str) -> DataFrame:
    """Build and write a table, clean up its scratch data, and read back the written output."""
    with scratch_scope():
        df = build()
        if file_format == "parquet":
            return store(df, path)
        write_csv(df, path)
    return read_csv(df.sparkSession, path, dict(df.dtypes))
