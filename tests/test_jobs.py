"""Tests for batch job output, input validation and failure recovery."""

import csv
from datetime import date, timedelta
from decimal import Decimal

import pytest

from duebook import Ledger, enrich_invoices, schema
from duebook.enrichment.rules import parse_dates
from duebook.plans import bundle, month_end
from duebook.plans.analysis_job import REPORTS, run_analysis
from duebook.plans.dashboard_job import refresh_dashboard
from duebook.plans.enriched_table import EnrichedTable
from duebook.plans.enrichment_job import run_enrichment
from duebook.plans.export_comparison import write_export_differences
from duebook.plans.export_intake import ExportIngestor
from duebook.plans.invoice_table import InvoiceTable
from duebook.plans.notices import REPEATED_NUMBER, UNKNOWN_CURRENCY, read_audit
from duebook.plans.stored_sql import query_stored_invoices
from duebook.plans.vendor_statements import write_vendor_statements
from duebook.reports.kpis import kpi_summary
from duebook.sources.batch_tables import BatchLog
from duebook.sources.csv_files import read_enriched_csv, write_csv
from tests.awkward_ledger import EdgeCaseLedger
from tests.builders import (
    change,
    changes,
    create_df,
    invoices,
    payment,
    payments,
    values,
)
from tests.comparison import assert_same_rows
from tests.interruptions import InjectedFailure, corrupt_files, fail_at_call

JUNE = date(2025, 6, 30)
JULY = date(2025, 7, 31)
AUGUST = date(2025, 8, 31)


def read_csv_records(directory):
    records = []
    for part_file in sorted(directory.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


@pytest.fixture(scope="module")
def export(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("export"))
    write_csv(
        Ledger(spark, str(data_dir / "sf0.001")).invoices.selectExpr("'x' note", "*"),
        path,
    )
    return path


def test_enrichment_writes_sorted_rows_and_returns_summary(
    spark, export, tmp_path, caplog, at_either_size
):
    target = tmp_path / "new" / "enriched"
    summary = run_enrichment(spark, export, str(target))
    records = read_csv_records(target)
    assert list(records[0]) == ["note", *schema.ENRICHED_INVOICE_SCHEMA]
    sort_keys = [
        (record["posting_date"] or "~", record["invoice_num"] or "~")
        for record in records
    ]
    assert sort_keys == sorted(sort_keys)
    assert (
        summary.kpis
        == kpi_summary(read_enriched_csv(spark, str(target))).first().asDict()
    )
    assert summary.currency_mix.first().currency == "USD"
    assert "converted at 1" in caplog.text


def test_enrichment_rejects_invalid_input_before_writing_output(spark, tmp_path):
    source = str(tmp_path / "export")
    target = tmp_path / "enriched"
    write_csv(invoices(spark, {}).drop("status", "due_date"), source)
    with pytest.raises(ValueError, match="due_date, status"):
        run_enrichment(spark, source, str(target))
    with pytest.raises(ValueError, match="would replace the input"):
        run_enrichment(spark, source, str(tmp_path))
    assert not target.exists()


def test_enrichment_and_analysis_handle_empty_export(spark, tmp_path):
    source = tmp_path / "export.csv"
    target = str(tmp_path / "enriched")
    source.write_text(",".join(schema.INVOICE_SCHEMA) + "\n")
    kpis = run_enrichment(spark, str(source), target).kpis
    assert (kpis["total_invoices"], kpis["overdue_usd"], kpis["avg_days_to_pay"]) == (
        0,
        0,
        None,
    )
    manifest_df = run_analysis(spark, target, str(tmp_path / "reports"), "csv")
    assert values(manifest_df, "row_count", "control_total") == [(0, 0)] * 8
    audit_df = read_audit(spark, REPEATED_NUMBER, str(tmp_path / "reports"))
    assert values(audit_df) == [(REPEATED_NUMBER, None, 0, True)]


def test_jobs_store_all_audit_findings_until_input_is_fixed(spark, tmp_path):
    source, target, reports_dir = (
        str(tmp_path / name) for name in ("export", "enriched", "reports")
    )
    invalid_rows = [{"invoice_num": f"N{n}", "currency": f"X{n}"} for n in range(30)]
    write_csv(invoices(spark, *invalid_rows, *invalid_rows), source)
    run_enrichment(spark, source, target)
    run_analysis(spark, target, reports_dir)
    for name, output_dir, prefix in (
        (UNKNOWN_CURRENCY, target, "X"),
        (REPEATED_NUMBER, reports_dir, "N"),
    ):
        expected = [(name, f"{prefix}{n}", 2, False) for n in range(30)]
        assert_same_rows(values(read_audit(spark, name, output_dir)), expected)

    write_csv(invoices(spark, {}), source)
    run_enrichment(spark, source, target)
    assert values(read_audit(spark, UNKNOWN_CURRENCY, target), "passed") == [True]


def test_queries_read_stored_rows_without_recomputing_enrichment(
    spark, tmp_path, caplog, capsys
):
    duplicates_df = invoices(spark, *[{"invoice_num": "A", "vendor_num": "V"}] * 2)
    enriched_dir = str(tmp_path / "enriched")
    month_end_dir = str(tmp_path / "closes")
    write_csv(enrich_invoices(duplicates_df), enriched_dir)
    month_end.run_month_end(duplicates_df, month_end_dir, [JULY], max_stages=1)
    query = "SELECT count_if(duplicate_risk_flag), max(days_past_due) FROM ap_data"
    result_df = query_stored_invoices(spark, enriched_dir, query).union(
        query_stored_invoices(spark, month_end_dir, query, JULY)
    )
    assert values(result_df) == [(1, None), (1, 11)]
    result_df.explain()
    assert "Window" not in capsys.readouterr().out and "'A' (2)" in caplog.text
    with pytest.raises(FileNotFoundError, match="Run the enrichment first"):
        query_stored_invoices(spark, month_end_dir, query, AUGUST)


def test_manifest_is_empty_after_failed_refresh(spark, tmp_path):
    enriched_df = enrich_invoices(invoices(spark, {}))
    reports = REPORTS[:2]
    bundle.publish_reports(enriched_df, reports, str(tmp_path))
    with fail_at_call(bundle, "store", 3), pytest.raises(InjectedFailure):
        bundle.publish_reports(enriched_df, reports, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "manifest")).isEmpty()


def test_exports_are_compared_by_invoice_number(spark, tmp_path):
    def make_export(*rows):
        return invoices(
            spark, *[{"invoice_num": n, "vendor_num": "V"} | row for n, row in rows]
        )

    repriced = {"invoice_amount": 130, "status": None}
    old_df = make_export(
        ("same", {}), ("gone", {}), ("copy", {}), ("copy", {}), (None, {})
    )
    new_df = make_export(
        (None, repriced), ("copy", {}), ("new", {"currency": "EUR"}), ("same", {})
    )
    expected = [
        ("gone", "removed", 1, 0, None, -100),
        ("new", "added", 0, 1, None, 107.21),
        ("copy", "changed", 2, 1, "", -100),
        (None, "changed", 1, 1, "invoice_amount,status", 30),
    ]
    assert_same_rows(
        values(write_export_differences(old_df, new_df, str(tmp_path))), expected
    )


def test_statement_lists_invoices_before_same_day_payments(spark, tmp_path):
    invoice = {"vendor_num": "V", "invoice_num": "B", "posting_date": str(JUNE)}
    credit_note = invoice | {"invoice_num": "A", "invoice_amount": -20}
    invoices_df = parse_dates(
        invoices(spark, invoice, invoice, credit_note, invoice | {"currency": None})
    )
    same_day_payment = payment(1, 90, "2025-06-30 23:59", invoice_num="A")
    payments_df = payments(
        spark, same_day_payment, same_day_payment, payment(2, 5, "2025-07-01")
    )
    statements_df = write_vendor_statements(
        invoices_df, payments_df, JUNE, str(tmp_path)
    )
    assert sorted(
        values(
            statements_df, "line_no", "entry_type", "invoice_num", "amount", "balance"
        )
    ) == [
        (1, "invoice", "A", -20, -20),
        (2, "invoice", "B", 100, 80),
        (3, "payment", "A", -90, -10),
    ]


def test_analysis_writes_eight_ordered_reports(spark, export, tmp_path, caplog):
    enriched_dir = str(tmp_path / "enriched")
    with pytest.raises(FileNotFoundError, match="Run the enrichment job first"):
        run_analysis(spark, enriched_dir, str(tmp_path))
    run_enrichment(spark, export, enriched_dir)
    manifest = run_analysis(spark, enriched_dir, str(tmp_path), "csv").collect()
    assert "occur more than once" in caplog.text
    for report, entry in zip(REPORTS, manifest, strict=True):
        rows = report.build(spark.table("ap_data")).collect()
        expected = [row[report.control_column] for row in rows]
        written = [
            record[report.control_column]
            for record in read_csv_records(tmp_path / entry.report)
        ]
        assert [Decimal(text) if text else None for text in written] == expected
        assert (entry.row_count, entry.control_total) == (
            len(written),
            sum(filter(None, expected)),
        )


def test_dashboard_refresh_overwrites_existing_tables(spark, tmp_path):
    with pytest.raises(ValueError, match="currency, vendor_name"):
        refresh_dashboard(
            invoices(spark, {}).drop("vendor_name", "currency"), str(tmp_path)
        )
    refresh_dashboard(invoices(spark, {}, {"currency": "EUR"}), str(tmp_path))
    refresh_dashboard(invoices(spark, {}), str(tmp_path))
    assert values(spark.read.parquet(str(tmp_path / "currency_mix"))) == [("USD", 1)]


def test_month_end_resumes_and_reruns_overwrite_only_requested_dates(spark, tmp_path):
    one_invoice_df = invoices(spark, {})
    two_invoices_df = invoices(spark, {}, {})
    output_dir = str(tmp_path)

    def read_overdue_counts():
        history_df = month_end.read_kpi_history(spark, output_dir)
        return sorted(values(history_df, "snapshot_date", "overdue_count"))

    with fail_at_call(month_end, "kpi_summary", 2), pytest.raises(InjectedFailure):
        month_end.run_month_end(one_invoice_df, output_dir, [JUNE, JULY, AUGUST])
    assert read_overdue_counts() == [(JUNE, 0)]
    resumed_stages = month_end.run_month_end(
        one_invoice_df, output_dir, [JUNE, JULY, AUGUST]
    )
    assert resumed_stages == [f"report-{JULY}", f"enrich-{AUGUST}", f"report-{AUGUST}"]
    assert read_overdue_counts() == [(JUNE, 0), (JULY, 1), (AUGUST, 1)]

    month_end.run_month_end(one_invoice_df, output_dir, [JULY], max_stages=1)
    month_end.run_month_end(two_invoices_df, output_dir, [JULY], resume=False)
    assert read_overdue_counts() == [(JUNE, 0), (JULY, 2), (AUGUST, 1)]
    exceptions_df = spark.read.parquet(f"{output_dir}/exception_summary")
    assert sorted(values(exceptions_df, "snapshot_date", "invoice_count")) == [
        (JULY, 2),
        (AUGUST, 1),
    ]


@pytest.mark.parametrize("next_date", [JUNE, JULY])
def test_interrupted_run_is_not_resumed_with_different_export(
    spark, tmp_path, next_date
):
    month_end.run_month_end(invoices(spark, {}), str(tmp_path), [JUNE], max_stages=1)
    month_end.run_month_end(invoices(spark, {}, {}, {}), str(tmp_path), [next_date])
    history_df = month_end.read_kpi_history(spark, str(tmp_path))
    assert values(history_df, "snapshot_date", "total_invoices") == [(next_date, 3)]


def test_ingestion_quarantines_invalid_input_and_loads_each_file_once(spark, tmp_path):
    def make_lines_df(**files):
        rows = [
            (name, n, text)
            for name in files
            for n, text in enumerate(files[name], start=1)
        ]
        return create_df(spark, schema.EXPORT_LINE_SCHEMA, rows)

    # The malformed lines are synthetic test data.
    header = ",".join(schema.REQUIRED_COLUMNS)
    record = '" a,""b"" ",,,,,1.5,0,USD,Open,V,,,,'
    malformed_lines = [record + ",", record + '"', record.replace("1.5", '"1,5"')]
    accepted_file_lines = ["\ufeff" + header, record, "", header, *malformed_lines]
    first_batch_df = make_lines_df(
        good=accepted_file_lines, bad=[header.replace("status", "Status"), record]
    )
    ingestor = ExportIngestor(spark, str(tmp_path))
    with fail_at_call(BatchLog, "write", 2), pytest.raises(InjectedFailure):
        ingestor.load(first_batch_df)
    assert ingestor.invoices().isEmpty()

    ingestor.load(first_batch_df)
    assert values(ingestor.invoices(), "line_no", "invoice_num") == [(2, ' a,"b" ')]
    assert values(ingestor.rejected_files()) == [("bad", "status")]

    ingestor.load(make_lines_df(good=accepted_file_lines, bad=[header, record]))
    assert sorted(values(ingestor.invoices(), "file_name")) == ["bad", "good"]
    assert ingestor.rejected_files().isEmpty()
    assert sorted(values(ingestor.quarantine())) == [
        ("good", 5, malformed_lines[0], "wrong_field_count"),
        ("good", 6, malformed_lines[1], "bad_quoting"),
        ("good", 7, malformed_lines[2], "bad_invoice_amount"),
    ]


def test_merge_by_month_resumes_and_applies_late_arriving_changes(spark, tmp_path):
    change_rows = [
        change(1, "I0", "2025-07-09", "D"),
        change(2, "I0", "2025-07-01", sent_at="2025-08-02"),
        change(3, "new", "2025-08-03", "I"),
    ]
    table = InvoiceTable(spark, str(tmp_path))
    table.load(invoices(spark, {}, {"invoice_num": "I0"}, {}))
    with fail_at_call(BatchLog, "write", 2), pytest.raises(InjectedFailure):
        table.merge_by_month(changes(spark, *change_rows))
    assert values(table.read(), "invoice_num") == ["I2"]

    assert [
        label[:7] for label in table.merge_by_month(changes(spark, *change_rows))
    ] == ["2025-08"]
    change_rows.append(change(4, "I2", "2025-07-30"))
    assert [
        label[:7] for label in table.merge_by_month(changes(spark, *change_rows))
    ] == ["2025-07"]
    assert sorted(values(table.read(), "invoice_num", "last_update_id")) == [
        ("I2", 4),
        ("new", 3),
    ]


def test_enriched_table_matches_full_enrichment_after_each_batch(spark, tmp_path):
    ledger = EdgeCaseLedger(2).tables()
    export_df = create_df(spark, schema.INVOICE_SCHEMA, ledger["ap_invoices"])
    enriched_table = EnrichedTable(spark, str(tmp_path / "enriched"))
    invoice_table = InvoiceTable(spark, str(tmp_path / "plain"))
    enriched_table.load(export_df)
    invoice_table.load(export_df)
    for batch_id in (0, 1, 2, 0):
        changes_df = changes(spark, *ledger["ap_invoice_updates"][batch_id::3])
        enriched_table.apply(changes_df)
        invoice_table.merge(str(batch_id), changes_df)
        expected_df = enrich_invoices(invoice_table.read().drop("last_update_id"))
        assert_same_rows(enriched_table.read().collect(), expected_df.collect())


def test_update_reads_only_nearby_periods_and_writes_only_changed_rows(spark, tmp_path):
    alternating_amount_rows = [
        {
            "vendor_num": "V",
            "posting_date": str(JUNE - timedelta(10 * n)),
            "invoice_amount": n % 2,
        }
        for n in range(40)
    ]
    table = EnrichedTable(spark, str(tmp_path))
    table.load(invoices(spark, *alternating_amount_rows))
    assert (
        corrupt_files(
            tmp_path / "base", unless=lambda row: row["posting_date"].year == 2025
        )
        > 5
    )
    table.apply(changes(spark, change(1, "I5", "2025-07-01", "D")))
    assert values(table.read().where("duplicate_risk_flag"), "invoice_num") == ["I4"]
    written_df = spark.read.parquet(str(tmp_path / "merged")).where(
        "is_removed IS NULL"
    )
    assert values(written_df, "invoice_num") == ["I4"]
