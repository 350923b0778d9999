"""Recurring month-end pipeline that runs enrichment and then reporting for each snapshot date.

The output folder holds three tables partitioned by ``snapshot_date``: ``enriched``,
``exception_summary`` and ``kpi_history``. Each run writes stage completion markers under ``_runs``.
"""

import json
import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.controls.data_quality import row_fingerprint
from duebook.enrichment.enrich import enrich_invoices, recompute_derived_columns
from duebook.reports.kpis import kpi_summary
from duebook.reports.questions import exception_summary
from duebook.schema import require_columns
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.filesystem import Location
from duebook.sources.pinned_settings import pin_settings
from duebook.sources.scratch import scratch_scope, store

log = logging.getLogger(__name__)

_FINISHED_MARKER = "finished"
_TASK_FILE = "_task.json"


def run_month_end(
    invoices: DataFrame,
    folder: str,
    snapshots: Iterable[date],
    settings: Settings = DEFAULT_SETTINGS,
    max_stages: int | None = None,
    resume: bool = True,
) -> list[str]:
    """Enrich and report for each snapshot date, and return the names of the stages this call ran.

    If ``resume`` is true and the previous run is unfinished and used the same invoices and dates,
    it is resumed and its completed stages are skipped. Otherwise the partitions for the given
    dates are overwritten and all others are left unchanged. ``max_stages`` stops the run early,
    for example to fit a maintenance window.

    Raises:
        ValueError: If required columns are missing, or the resumed run used different settings.
    """
    require_columns(invoices.columns)
    snapshots = sorted(set(snapshots))
    run = _MonthEndRun(invoices, folder, snapshots, settings, resume)
    stages = {
        f"{stage.__name__}-{snapshot}": (stage, snapshot)
        for snapshot in snapshots
        for stage in (run.enrich, run.report)
    }
    completed = run.progress.children()
    pending = [name for name in stages if name not in completed]
    stages_to_run = pending[:max_stages]
    for name in stages_to_run:
        stage, snapshot = stages[name]
        with scratch_scope():
            stage(snapshot)
        (run.progress / name).touch()
        log.info("Completed %s", name)
    if stages_to_run == pending:
        (run.progress / _FINISHED_MARKER).touch()
    return stages_to_run


def read_kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the KPIs for every reported snapshot date."""
    history = spark.read.parquet(f"{folder}/kpi_history")
    return history.selectExpr(
        "date(snapshot_date) AS snapshot_date", "* EXCEPT (snapshot_date)"
    )


def read_enriched_snapshot(
    spark: SparkSession, folder: str, snapshot: date
) -> DataFrame:
    """Read the enriched invoices for one snapshot date.

    Raises:
        FileNotFoundError: If the partition is missing or incomplete.
    """
    path = _partition_path(folder, "enriched", snapshot)
    if not (Location(spark, path) / "_SUCCESS").exists():
        raise FileNotFoundError(
            f"No enriched invoices at {path}. Run the enrichment first."
        )
    return spark.read.parquet(path)


def _partition_path(folder: str, table: str, snapshot: date) -> str:
    return f"{folder}/{table}/snapshot_date={snapshot}"


def _checksum(invoices: DataFrame) -> str:
    """Compute a checksum of the rows that is independent of row order and file layout."""
    fingerprints = invoices.select(*row_fingerprint(sorted(invoices.columns)))
    return str(fingerprints.selectExpr("sum(CAST(high AS decimal(20,0)))").first()[0])


class _MonthEndRun:
    """A run's enrich and report stages, and the folder that holds their completion markers."""

    def __init__(
        self,
        invoices: DataFrame,
        folder: str,
        snapshots: list[date],
        settings: Settings,
        resume: bool,
    ):
        self._invoices = invoices
        self._folder = folder
        self._settings = settings
        task_json = json.dumps(
            {"dates": list(map(str, snapshots)), "invoices": _checksum(invoices)}
        )
        runs_dir = Location(invoices.sparkSession, folder) / "_runs"
        previous_runs = runs_dir.children()
        self.progress = runs_dir / f"{len(previous_runs):06d}"
        if (
            resume
            and previous_runs
            and not (runs_dir / previous_runs[-1] / _FINISHED_MARKER).exists()
        ):
            if (runs_dir / previous_runs[-1] / _TASK_FILE).read_text() == task_json:
                self.progress = runs_dir / previous_runs[-1]
            else:
                log.warning(
                    "Abandoning run %s, which had other invoices or dates",
                    previous_runs[-1],
                )
        pin_settings(invoices.sparkSession, self.progress.path, settings)
        (self.progress / _TASK_FILE).write_text(task_json)

    def enrich(self, snapshot: date) -> None:
        """Enrich one snapshot. Duplicate flags are computed for the run's first date and reused."""
        settings = self._settings.at(snapshot)
        markers = (name.partition("-") for name in self.progress.children())
        if enriched_dates := [
            date_str for stage, _, date_str in markers if stage == "enrich"
        ]:
            enriched = recompute_derived_columns(
                self._read_enriched(date.fromisoformat(enriched_dates[0])), settings
            )
        else:
            enriched = enrich_invoices(self._invoices, settings)
        self._write(enriched, "enriched", snapshot)

    def report(self, snapshot: date) -> None:
        enriched = self._read_enriched(snapshot)
        self._write(exception_summary(enriched), "exception_summary", snapshot)
        self._write(kpi_summary(enriched), "kpi_history", snapshot)

    def _read_enriched(self, snapshot: date) -> DataFrame:
        path = _partition_path(self._folder, "enriched", snapshot)
        return self._invoices.sparkSession.read.parquet(path)

    def _write(self, rows: DataFrame, table: str, snapshot: date) -> None:
        store(rows, _partition_path(self._folder, table, snapshot))
