"""Command-line interface with one subcommand per job. ``spark-submit`` configures the cluster."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from duebook import catalog, schema
from duebook.changes.history import get_versions_as_of, write_version_history
from duebook.enrichment.enrich import enrich_invoices
from duebook.enrichment.rules import convert_to_usd, parse_dates
from duebook.plans.analysis_job import run_analysis
from duebook.plans.bundle import FILE_FORMATS
from duebook.plans.dashboard_job import refresh_dashboard
from duebook.plans.enriched_table import EnrichedTable
from duebook.plans.enrichment_job import run_enrichment
from duebook.plans.export_comparison import write_export_differences
from duebook.plans.export_intake import ExportIngestor
from duebook.plans.invoice_table import InvoiceTable
from duebook.plans.month_end import read_kpi_history, run_month_end
from duebook.plans.stored_sql import query_stored_invoices
from duebook.plans.vendor_statements import write_vendor_statements
from duebook.reports.adhoc import run_sql
from duebook.reports.estimates import VendorSketchTable
from duebook.settings import ISO_DATE_FORMAT, REPORTING_DATE, REPORTING_RATES, Settings
from duebook.sources.branch_exports import read_lines
from duebook.sources.ledger import read_invoices
from duebook.sources.scratch import reusable
from duebook.streaming.job import read_parquet_stream
from duebook.streaming.payment_confirmation import (
    PaymentConfirmationStream,
    union_claims_and_payments,
)

_EXPORT_HELP = "the raw invoice export: CSV, or Parquet if the path ends in .parquet"
_CHANGES_HELP = "the change feed, as Parquet"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and preview its result, or write the full result to ``--output``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    try:
        settings = Settings(
            args.snapshot, REPORTING_RATES | dict(args.rate), args.date_format
        )
        spark = SparkSession.builder.appName(f"duebook {args.command}").getOrCreate()
        result = args.run(spark, args, settings)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=False)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"duebook: {error}\n")


def _enrich(spark: SparkSession, args: Namespace, settings: Settings) -> DataFrame:
    """Turn a raw CSV export into the enriched CSV, and log its KPIs."""
    return run_enrichment(
        spark, args.export, args.target, settings, args.multiline
    ).currency_mix


def _analyse(spark: SparkSession, args: Namespace, settings: Settings) -> DataFrame:
    """Generate the eight business reports from the enriched CSV."""
    return run_analysis(spark, args.enriched, args.folder, args.format)


def _dashboard(spark: SparkSession, args: Namespace, settings: Settings) -> DataFrame:
    """Refresh the dashboard tables."""
    return refresh_dashboard(
        _read_export(spark, args), args.folder, settings, args.format
    )


def _month_end(spark: SparkSession, args: Namespace, settings: Settings) -> DataFrame:
    """Run enrichment and reporting for each snapshot date, resuming an unfinished run."""
    export = _read_export(spark, args)
    run_month_end(export, args.folder, args.dates, settings, resume=not args.start_over)
    return read_kpi_history(spark, args.folder).orderBy("snapshot_date")


def _compare(spark: SparkSession, args: Namespace, settings: Settings) -> DataFrame:
    """List the invoices that were added, removed or changed since an earlier export."""
    previous_export = read_invoices(spark, args.earlier, args.multiline)
    return write_export_differences(
        previous_export, _read_export(spark, args), args.folder, settings
    )


def _statements(spark: SparkSession, args: Namespace, settings: Settings) -> DataFrame:
    """Write every vendor's statement of account as of the snapshot date."""
    payments = spark.read.parquet(args.payments)
    schema.require_columns(payments.columns, schema.PAYMENT_SCHEMA, args.payments)
    invoices = parse_dates(_read_export(spark, args), settings)
    return write_vendor_statements(invoices, payments, settings.snapshot, args.folder)


def _ingest(spark: SparkSession, args: Namespace, settings: Settings) -> DataFrame:
    """Load CSV exports with differing headers into one table, and list the rejected files."""
    ingestor = ExportIngestor(spark, args.folder)
    ingestor.load(reusable(read_lines(spark, args.files)))
    return ingestor.rejected_files()


def _merge(spark: SparkSession, args: Namespace, settings: Settings) -> DataFrame:
    """Merge the change feed into a stored invoice table, plain or enriched."""
    if args.enriched:
        table = EnrichedTable(spark, args.folder, settings)
        apply_changes = table.apply
    else:
        table = InvoiceTable(spark, args.folder)
        apply_changes = table.merge_by_month
    if args.export:
        table.load(_read_export(spark, args))
    apply_changes(_read_changes(spark, args))
    return table.read()


def _history(spark: SparkSession, args: Namespace, settings: Settings) -> DataFrame:
    """Rebuild the invoice version history table from the change feed."""
    versions = write_version_history(_read_changes(spark, args), args.folder)
    return get_versions_as_of(versions, args.at) if args.at else versions


def _active_vendors(
    spark: SparkSession, args: Namespace, settings: Settings
) -> DataFrame:
    """Add an export to the monthly vendor sketches, and estimate active vendor counts."""
    sketches = VendorSketchTable(spark, args.folder)
    sketches.add(args.delivery, parse_dates(_read_export(spark, args), settings))
    return sketches.active_vendors(args.months)


def _model(spark: SparkSession, args: Namespace, settings: Settings) -> DataFrame:
    """Score an export with a saved model, optionally training it on that export first."""
    invoices = convert_to_usd(
        parse_dates(_read_export(spark, args), settings), settings
    )
    model = catalog.MODELS[args.name](args.folder)
    if args.train:
        model.fit(invoices)
    return model.score(invoices)


def _stream(spark: SparkSession, args: Namespace, settings: Settings) -> DataFrame:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job = catalog.STREAMS[args.name](spark, args.folder, settings)
    stream = read_parquet_stream(
        spark, args.inbox, job.INBOX_LAYOUT, args.files_per_batch
    )
    if isinstance(job, PaymentConfirmationStream):
        if not args.payments:
            raise ValueError(f"The {args.name} stream needs --payments.")
        stream = union_claims_and_payments(
            stream, read_parquet_stream(spark, args.payments, schema.PAYMENT_SCHEMA)
        )
    if args.export:
        if not hasattr(job, "load"):
            raise ValueError(f"The {args.name} stream does not start from an export.")
        job.load(_read_export(spark, args))
    return job.run(stream, args.every)


def _sql(spark: SparkSession, args: Namespace, settings: Settings) -> DataFrame:
    """Run a SQL query against the enriched invoices, exposed as ap_data."""
    if args.enriched or args.month_end:
        return query_stored_invoices(spark, args.export, args.question, args.month_end)
    return run_sql(enrich_invoices(_read_export(spark, args), settings), args.question)


def _query(spark: SparkSession, args: Namespace, settings: Settings) -> DataFrame:
    """Run a named query over a ledger folder."""
    return catalog.run_query(args.name, spark, args.ledger, settings)


def _read_export(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_invoices(spark, args.export, args.multiline)


def _read_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    changes = spark.read.parquet(args.changes)
    schema.require_columns(changes.columns, schema.INVOICE_CHANGE_SCHEMA, args.changes)
    return changes.select(*schema.INVOICE_CHANGE_SCHEMA)


def _parse_rate(text: str) -> tuple[str, float]:
    currency, _, usd_rate = text.partition("=")
    return currency, float(usd_rate)


def _add_choice_argument(
    parser: argparse.ArgumentParser, choices: Mapping[str, Callable]
) -> None:
    """Add a positional ``name`` argument, and list each choice's docstring summary in the help."""
    parser.add_argument(
        "name", choices=sorted(choices), metavar="name", help="as listed below"
    )
    summaries = {
        name: choice.__doc__.splitlines()[0] for name, choice in sorted(choices.items())
    }
    parser.epilog = "\n".join(
        f"{name}\n    {summary}" for name, summary in summaries.items()
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("settings", argument_default=argparse.SUPPRESS)
    group.add_argument("--snapshot", type=date.fromisoformat, metavar="YYYY-MM-DD")
    group.add_argument(
        "--rate", type=_parse_rate, action="append", metavar="CODE=DOLLARS"
    )
    group.add_argument("--date-format", metavar="PATTERN", help="of the export's dates")
    group.add_argument(
        "--single-line",
        dest="multiline",
        action="store_false",
        help="no CSV field holds a line break, which makes a large file quicker to read",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="duebook", description="Accounts-payable analytics."
    )
    parser.set_defaults(
        snapshot=REPORTING_DATE, rate=[], date_format=ISO_DATE_FORMAT, multiline=True
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, choices=None, with_settings=True, **arguments: str
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if choices:
            _add_choice_argument(subparser, choices)
        for argument, help_text in arguments.items():
            subparser.add_argument(argument, help=help_text)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        if with_settings:
            _add_settings_arguments(subparser)
        return subparser

    add_command(
        "enrich", _enrich, export="the raw CSV export", target="the folder to replace"
    )

    analyse_parser = add_command(
        "analyse",
        _analyse,
        with_settings=False,
        enriched="the enriched CSV",
        folder="for reports",
    )
    dashboard_parser = add_command(
        "dashboard", _dashboard, export=_EXPORT_HELP, folder="for the tables"
    )
    for subparser in (analyse_parser, dashboard_parser):
        subparser.add_argument(
            "--format", choices=FILE_FORMATS, default=FILE_FORMATS[0]
        )

    month_end_parser = add_command(
        "month-end", _month_end, export=_EXPORT_HELP, folder="for the tables"
    )
    month_end_parser.add_argument(
        "dates", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    month_end_parser.add_argument(
        "--start-over", action="store_true", help="abandon an unfinished run"
    )

    add_command(
        "compare",
        _compare,
        earlier="the old export",
        export=_EXPORT_HELP,
        folder="for the result",
    )
    add_command(
        "statements",
        _statements,
        export=_EXPORT_HELP,
        payments="the bank's payments, as Parquet",
        folder="for the statements",
    )
    add_command(
        "ingest",
        _ingest,
        with_settings=False,
        files="the CSV exports",
        folder="of the table",
    )

    merge_parser = add_command(
        "merge", _merge, changes=_CHANGES_HELP, folder="of the table"
    )
    merge_parser.add_argument(
        "--export", help=f"{_EXPORT_HELP}; needed the first time only"
    )
    merge_parser.add_argument(
        "--enriched", action="store_true", help="keep all 57 columns current"
    )

    history_parser = add_command(
        "history",
        _history,
        with_settings=False,
        changes=_CHANGES_HELP,
        folder="of the table",
    )
    history_parser.add_argument(
        "--at", type=datetime.fromisoformat, help="show this moment's versions"
    )

    vendors_parser = add_command(
        "active-vendors", _active_vendors, export=_EXPORT_HELP, folder="of the sketches"
    )
    vendors_parser.add_argument(
        "delivery", help="a name for the export, so that it is added only once"
    )
    vendors_parser.add_argument(
        "--months", type=int, default=12, help="the length of the trailing period"
    )

    model_parser = add_command(
        "model", _model, catalog.MODELS, export=_EXPORT_HELP, folder="of the model"
    )
    model_parser.add_argument(
        "--train", action="store_true", help="replace the stored model first"
    )

    stream_parser = add_command(
        "stream", _stream, catalog.STREAMS, inbox="where the files arrive"
    )
    stream_parser.add_argument("folder", help="for the job's tables and checkpoint")
    stream_parser.add_argument(
        "--export", help=f"{_EXPORT_HELP}; what the changes apply to"
    )
    stream_parser.add_argument(
        "--payments", help="where the payments to confirm changes with arrive"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in such steps"
    )
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )

    sql_parser = add_command(
        "sql", _sql, export=_EXPORT_HELP, question="Spark SQL that reads ap_data"
    )
    source_group = sql_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--enriched", action="store_true", help="the input is the enriched CSV"
    )
    source_group.add_argument(
        "--month-end",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="the input is the folder of the month-end runs, of which this date is meant",
    )

    add_command("query", _query, catalog.QUERIES, ledger="a folder of Parquet tables")
    return parser
