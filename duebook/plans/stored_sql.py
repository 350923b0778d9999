"""Run SQL queries against enriched invoices written by a previous job."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.plans.month_end import read_enriched_snapshot
from duebook.plans.notices import format_counts, find_duplicate_invoice_numbers
from duebook.reports.adhoc import run_sql
from duebook.sources.csv_files import read_enriched_csv

log = logging.getLogger(__name__)


def query_stored_invoices(
    spark: SparkSession, source: str, query: str, month_end: date | None = None
) -> DataFrame:
    """Query the stored invoices through the ``ap_data`` view, without recomputing any columns.

    ``source`` is the enrichment job's CSV or, if ``month_end`` is set, the month-end output folder.
    Duplicate invoice numbers trigger a warning first, because every occurrence is counted.

    Raises:
        FileNotFoundError: If the job output has not been written.
    """
    if month_end:
        enriched = read_enriched_snapshot(spark, source, month_end)
    else:
        enriched = read_enriched_csv(spark, source)
    if duplicate_summary := format_counts(
        find_duplicate_invoice_numbers(enriched).orderBy("invoice_num")
    ):
        log.warning(
            "Invoice numbers occur more than once and count each time: %s",
            duplicate_summary,
        )
    return run_sql(enriched, query)
