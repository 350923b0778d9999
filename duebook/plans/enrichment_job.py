"""Enrich a raw CSV export, write it as a dashboard-ready CSV and compute its KPIs."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import asc_nulls_last

from duebook.controls.data_quality import unknown_currencies
from duebook.enrichment.duplicate_risk import flag_duplicate_risk
from duebook.enrichment.enrich import recompute_derived_columns
from duebook.enrichment.rules import parse_dates
from duebook.operators.ordered import sort_evenly
from duebook.plans.notices import UNKNOWN_CURRENCY, format_counts, store_audit
from duebook.reports.kpis import currency_mix, kpi_measures
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.csv_files import read_invoice_csv, write_csv
from duebook.sources.filesystem import Location
from duebook.sources.scratch import reusable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EnrichmentSummary:
    """KPIs and per-currency invoice counts for the rows written by the enrichment job."""

    kpis: dict[str, Any]
    currency_mix: DataFrame


def run_enrichment(
    spark: SparkSession,
    source: str,
    target: str,
    settings: Settings = DEFAULT_SETTINGS,
    multiline: bool = True,
) -> EnrichmentSummary:
    """Enrich ``source`` and write it to ``target``, sorted by posting date and invoice number.

    KPIs are collected as observed metrics during the write, avoiding an extra pass. Currencies
    with no exchange rate trigger a warning and are all recorded in an audit table under the target.

    Raises:
        ValueError: Before processing starts, if required columns are missing or if overwriting the
            target would delete the source or anything other than a previous output.
    """
    target_location = Location(spark, target)
    if target_location.contains(Location(spark, source)):
        raise ValueError(
            f"The output folder {target} would replace the input {source}."
        )
    target_location.require_replaceable()
    invoices = reusable(
        parse_dates(read_invoice_csv(spark, source, multiline), settings)
    )

    # Sort before deriving the remaining columns to halve the amount of data shuffled.
    sort_order = asc_nulls_last("posting_date"), asc_nulls_last("invoice_num")
    flagged = flag_duplicate_risk(invoices, narrow=True)
    enriched = recompute_derived_columns(sort_evenly(flagged, *sort_order), settings)
    observation = Observation()
    write_csv(enriched.observe(observation, *kpi_measures()), target)
    store_audit(UNKNOWN_CURRENCY, unknown_currencies(invoices, settings), target)

    summary = EnrichmentSummary(observation.get, currency_mix(invoices))
    log.info("Wrote %s as of %s", target, settings.snapshot)
    for name, value in summary.kpis.items():
        log.info("%s: %s", name, value)
    log.info("currency_mix: %s", format_counts(summary.currency_mix))
    return summary
