"""Write a job's data quality warnings to audit tables and summarize them in the log."""

import logging

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.expressions import literal, aliased_columns
from duebook.sources.scratch import store

log = logging.getLogger(__name__)

UNKNOWN_CURRENCY = "unknown_currency"
REPEATED_NUMBER = "repeated_invoice_num"

_WARNINGS = {
    UNKNOWN_CURRENCY: "currencies have no rate and are converted at 1",
    REPEATED_NUMBER: "invoice numbers occur more than once and count each time",
}
_MAX_LISTED_FINDINGS = 20


def format_counts(counts: DataFrame) -> str:
    """Format the first (value, count) rows as one line, or as an empty string if there are none."""
    rows = counts.take(_MAX_LISTED_FINDINGS + 1)
    entries = [f"{value!r} ({count})" for value, count in rows[:_MAX_LISTED_FINDINGS]]
    return ", ".join(entries + ["and more"] * (len(rows) > _MAX_LISTED_FINDINGS))


def find_duplicate_invoice_numbers(invoices: DataFrame) -> DataFrame:
    """Return each duplicated invoice number, including null, with its row count."""
    return invoices.groupBy("invoice_num").count().where("count > 1")


def store_audit(name: str, counts: DataFrame, folder: str) -> None:
    """Overwrite the named audit table under a job's folder with all (value, count) findings.

    An audit with no findings is written as a single row with ``passed`` set to true.
    """
    path = _audit_path(folder, name)
    findings = counts.toDF("finding", "row_count")
    stored_findings = store(_with_audit_columns(name, findings), path).select(
        "finding", "row_count"
    )
    if finding_count := stored_findings.count():
        examples = format_counts(stored_findings.orderBy("finding"))
        log.warning(
            "%d %s; all are listed in %s: %s",
            finding_count,
            _WARNINGS[name],
            path,
            examples,
        )
    else:
        placeholder = counts.sparkSession.sql(
            "SELECT string(NULL) AS finding, 0L AS row_count"
        )
        store(_with_audit_columns(name, placeholder), path)
        log.info("The audit %s found nothing, as recorded in %s", name, path)


def read_audit(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Read an audit's latest results: ``audit_name``, ``finding``, ``row_count`` and ``passed``."""
    return spark.read.parquet(_audit_path(folder, name))


def _with_audit_columns(name: str, findings: DataFrame) -> DataFrame:
    return findings.select(
        *aliased_columns(audit_name=literal(name)),
        "*",
        *aliased_columns(passed="row_count = 0"),
    )


def _audit_path(folder: str, name: str) -> str:
    # The leading underscore makes Spark skip this folder when reading the job's main output.
    return f"{folder}/_audits/{name}"
