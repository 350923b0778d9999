"""Tests for streaming jobs with late data, duplicates, restarts and mid-batch failures."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from duebook import Settings
from duebook.schema import INVOICE_SCHEMA, INVOICE_CHANGE_SCHEMA
from duebook.sources.batch_tables import BatchLog
from duebook.sources.scratch import create_scratch_folder
from duebook.streaming.bank_outflow import BankOutflowStream
from duebook.streaming.duplicate_alerts import DuplicateAlertStream
from duebook.streaming.invoices import EnrichmentStream, UpsertStream
from duebook.streaming.job import read_parquet_stream
from duebook.streaming.payment_confirmation import (
    PaymentConfirmationStream,
    union_claims_and_payments,
)
from duebook.streaming.stalled_alerts import StalledAlertStream
from duebook.streaming.totals import DailyActivityStream, OverdueExposureStream
from tests.builders import (
    PAID,
    change,
    changes,
    make_invoice_rows,
    invoices,
    payment,
    payments,
    values,
    write_parquet,
)
from tests.comparison import assert_same_rows
from tests.interruptions import InjectedFailure, corrupt_files, fail_at_call


def process_with_interruptions(job, batch_df, name):
    """Inject a failure between consecutive writes, retry until the batch completes, then replay it."""
    while True:
        try:
            with fail_at_call(BatchLog, "write", 2):
                job.process(batch_df, name)
        except InjectedFailure:
            continue
        return job.process(batch_df, name)


def test_incoming_invoices_are_enriched_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    for batch_id in range(2):
        write_parquet(
            input_dir / f"{batch_id}.parquet",
            INVOICE_SCHEMA,
            make_invoice_rows({}, {"posting_date": "?"}),
        )
        stream_df = read_parquet_stream(spark, str(input_dir), INVOICE_SCHEMA)
        EnrichmentStream(spark, job_dir).start(stream_df).awaitTermination()
    actual_rows = values(
        EnrichmentStream(spark, job_dir).read(), "invoice_num", "posting_month_label"
    )
    assert_same_rows(actual_rows, [("I0", "Jun 2025"), ("I1", None)] * 2)


def test_upserts_resume_after_failed_micro_batch(spark, tmp_path):
    batches = [
        [
            change(3, "A", "2025-07-03", amount_paid=30),
            change(4, "B", "2025-07-03", "D"),
        ],
        [
            change(2, "A", "2025-07-03"),
            change(5, "B", "2025-07-02"),
            change(6, "C", "2025-07-01"),
        ],
        [
            change(7, "C", "2025-07-02", "D"),
            change(8, "C", "2025-07-04", "I", currency="EUR"),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        write_parquet(
            tmp_path / "inbox" / f"{batch_id}.parquet", INVOICE_CHANGE_SCHEMA, rows
        )
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "inbox"), INVOICE_CHANGE_SCHEMA, files_per_batch=1
    )
    job = UpsertStream(spark, str(tmp_path / "job"))
    with fail_at_call(BatchLog, "write", 2), pytest.raises(StreamingQueryException):
        job.start(stream_df).awaitTermination()

    query = job.start(stream_df, every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    actual_rows = values(job.read(), "invoice_num", "update_id", "balance_usd")
    assert sorted(actual_rows) == [("A", 3, 70), ("C", 8, 107.21)]


def test_overdue_exposure_reflects_payments_cost_center_changes_and_deletes(
    spark, tmp_path, at_either_size
):
    job = OverdueExposureStream(spark, str(tmp_path), Settings(date(2025, 8, 31)))
    duplicate = {"invoice_num": "twice", "cost_center": "K1"}
    job.load(
        invoices(
            spark, duplicate, duplicate, {"cost_center": "K2"}, {"invoice_num": None}
        )
    )
    assert_same_rows(
        values(job.read()), [("K1", 2, 200), ("K2", 1, 100), (None, 1, 100)]
    )

    update = change(1, "twice", "2025-07-02", cost_center="K3", amount_paid=40)
    process_with_interruptions(
        job, changes(spark, update, change(2, "I2", "2025-07-05", **PAID)), "1"
    )
    assert_same_rows(values(job.read()), [("K3", 1, 60), (None, 1, 100)])

    stale_update = change(3, "I2", "2025-07-01")
    tombstone = change(5, "new", "2025-07-09", "D")
    process_with_interruptions(
        job, changes(spark, update, stale_update, tombstone), "2"
    )
    process_with_interruptions(
        job, changes(spark, change(4, "new", "2025-07-08", "I")), "3"
    )
    assert_same_rows(values(job.read()), [("K3", 1, 60), (None, 1, 100)])


def test_daily_activity_counts_each_on_time_change_once(
    spark, tmp_path, at_either_size
):
    job = DailyActivityStream(spark, str(tmp_path))
    on_time_change = change(5, "A", "2025-07-01", "I", sent_at="2025-07-04")
    late_change = change(6, "B", "2025-07-01", "I", sent_at="2025-07-04 00:00:01")
    process_with_interruptions(
        job, changes(spark, on_time_change, on_time_change, late_change), "1"
    )
    new_changes = change(1, "A", "2025-07-01 23:59"), change(9, "A", "2025-07-02", "D")
    process_with_interruptions(
        job, changes(spark, on_time_change, late_change, *new_changes), "2"
    )
    job.process(changes(spark), "3")
    assert values(job.read()) == [(date(2025, 7, 1), "C1", "Open", 2, 1, 100)]
    assert values(job.late_changes(), "update_id") == [6]


def test_duplicate_alerts_count_distinct_prior_invoice_numbers(
    spark, tmp_path, at_either_size
):
    def make_invoice(invoice_num, posting_date):
        return {
            "invoice_num": invoice_num,
            "vendor_num": "V",
            "posting_date": posting_date,
        }

    job = DuplicateAlertStream(spark, str(tmp_path))
    history = (
        make_invoice("M", "2025-05-21"),
        make_invoice("M", "2025-07-20"),
        make_invoice("A", "2025-05-20"),
    )
    job.load(invoices(spark, *history))
    same_number = change(1, "M", "2025-07-01", "I")
    duplicate = change(3, "Z", "2025-07-03", "I")
    process_with_interruptions(
        job, changes(spark, same_number, duplicate, change(9, "U", "2025-07-01")), "1"
    )
    columns = "update_id", "match_count", "first_match"
    assert values(job.read(), *columns) == [(3, 1, "M")]

    process_with_interruptions(
        job, changes(spark, duplicate, change(2, "B", "2025-07-02", "I")), "2"
    )
    assert sorted(values(job.read(), *columns)) == [(2, 1, "M"), (3, 2, "B")]


def test_stalled_alerts_fire_on_timeout_and_are_revised_by_late_changes(
    spark, tmp_path
):
    job = StalledAlertStream(spark, str(tmp_path))
    blocked_changes = [
        change(n, "A", f"2025-07-0{n}", status="Blocked") for n in (2, 5)
    ]
    resolved_in_time = [
        change(7, "B", "2025-07-01", status="In Review"),
        change(8, "B", "2025-07-16", "D"),
    ]
    process_with_interruptions(
        job, changes(spark, *blocked_changes, *resolved_in_time), "1"
    )
    alert_at = datetime(2025, 8, 1)
    assert job.read(alert_at).isEmpty()
    assert values(job.read(), "update_id", "alert_at", "released_at") == [
        (2, alert_at, None)
    ]

    unblock_changes = change(3, "A", "2025-07-03"), change(9, "A", "2025-08-20")
    process_with_interruptions(job, changes(spark, *unblock_changes), "2")
    assert values(job.read(datetime(2025, 8, 10)), "update_id", "released_at") == [
        (5, None)
    ]
    assert values(job.read(), "update_id", "released_at") == [
        (5, datetime(2025, 8, 20))
    ]


def test_payments_confirm_claims_regardless_of_arrival_order(
    spark, tmp_path, at_either_size
):
    job = PaymentConfirmationStream(spark, str(tmp_path))
    claims = [
        change(n, invoice_num, "2025-07-10", **PAID)
        for n, invoice_num in enumerate("ABC")
    ]
    at_window_end = payment(1, 100, "2025-07-17", invoice_num="A")
    at_window_start = payment(2, 100, "2025-07-10", invoice_num="B")
    outside_window = [
        payment(3, 100, "2025-07-17 00:00:01", invoice_num="C"),
        payment(4, 100, "2025-07-09 23:59:59", invoice_num="C"),
    ]

    def process_batch(name, claim_rows, payment_rows):
        batch_df = union_claims_and_payments(
            changes(spark, *claim_rows), payments(spark, *payment_rows)
        )
        process_with_interruptions(job, batch_df, name)
        return values(job.read(), "invoice_num", "payment_id")

    assert process_batch("1", claims[:1], [at_window_start, *outside_window]) == [
        ("A", None)
    ]
    actual_rows = process_batch(
        "2", claims, [at_window_end, at_window_end, at_window_start]
    )
    assert_same_rows(actual_rows, [("A", 1), ("B", 2), ("C", None)])


def test_stalled_alert_is_issued_only_once(spark, tmp_path):
    job = StalledAlertStream(spark, str(tmp_path))
    in_review_changes = [
        change(n, f"I{n}", f"2025-07-{n}", status="In Review") for n in (10, 20)
    ]
    job.process(changes(spark, *in_review_changes), "1")
    check_times = [datetime(2025, 7, 26), datetime(2025, 7, 27), datetime(2025, 8, 5)]
    assert [values(job.issue(now), "update_id") for now in check_times] == [
        [10],
        [],
        [20],
    ]


def test_bank_outflow_counts_each_payment_once_regardless_of_lateness(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchLog, "COMBINE_EVERY", 2)
    job = BankOutflowStream(spark, str(tmp_path))
    first_payment = payment(1, 100, "2025-03-09 02:30")
    refund = payment(2, -30, "2025-03-09 23:59")
    late_payment = payment(3, 5, "2025-03-09", sent_at="2025-09-01")
    out_of_order_payment = payment(0, 777, "2025-03-09")
    batches = (
        [first_payment, first_payment],
        [first_payment, refund, late_payment],
        [out_of_order_payment, refund],
    )
    for batch_id, rows in enumerate(batches):
        process_with_interruptions(job, payments(spark, *rows), str(batch_id))
    assert values(job.read()) == [(date(2025, 3, 9), "USD", None, 4, 882, 30, 852)]


def test_claims_are_retained_after_batch_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchLog, "COMBINE_EVERY", 2)
    job = PaymentConfirmationStream(spark, str(tmp_path))
    for n, invoice_num in enumerate("ABC"):
        payment_rows = [payment(9, 100, "2025-07-11", invoice_num="A")] * (
            invoice_num == "C"
        )
        claims_df = changes(spark, change(n, invoice_num, "2025-07-10", **PAID))
        job.process(
            union_claims_and_payments(claims_df, payments(spark, *payment_rows)), str(n)
        )
    actual_rows = values(job.read(), "invoice_num", "payment_id")
    assert_same_rows(actual_rows, [("A", 9), ("B", None), ("C", None)])


def test_single_insert_reads_only_nearby_date_partitions(spark, tmp_path):
    job = DuplicateAlertStream(spark, str(tmp_path))
    monthly_invoices = [
        {"vendor_num": "V", "posting_date": f"2025-{n:02d}-20"} for n in range(1, 13)
    ]
    job.load(invoices(spark, *monthly_invoices))
    assert (
        corrupt_files(tmp_path, unless=lambda row: 3 <= row["posting_date"].month <= 9)
        == 5
    )
    job.process(changes(spark, change(1, "new", "2025-07-01", "I")), "1")
    assert values(job.read(), "match_count", "first_match") == [(2, "I5")]


def test_single_change_reads_only_matching_invoice_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchLog, "COMBINE_EVERY", 2)
    exposure_job = OverdueExposureStream(
        spark, str(tmp_path / "exposure"), Settings(date(2025, 8, 31))
    )
    exposure_job.load(invoices(spark, *[{}] * 60))
    alert_job = StalledAlertStream(spark, str(tmp_path / "stalled"))
    blocked_changes = [
        change(n, f"I{n}", "2025-07-01", status="Blocked") for n in range(60)
    ]
    for batch_id, rows in enumerate(
        [blocked_changes[:30], blocked_changes[30:], blocked_changes[7:8]]
    ):
        alert_job.process(changes(spark, *rows), str(batch_id))
    for table in ("exposure/contributions", "stalled/statuses"):
        assert (
            corrupt_files(
                tmp_path / table, unless=lambda row: row["invoice_num"] == "I7"
            )
            > 10
        )

    for job in (exposure_job, alert_job):
        job.process(changes(spark, change(99, "I7", "2025-07-02", **PAID)), "3")
    assert (
        values(exposure_job.read(), "overdue_invoices")
        == [alert_job.read().count()]
        == [59]
    )


def test_stream_removes_scratch_dirs_and_rejects_changed_settings(
    spark, tmp_path, monkeypatch
):
    scratch_dirs = []
    monkeypatch.setattr(
        UpsertStream,
        "process",
        lambda *_: scratch_dirs.append(create_scratch_folder(spark)),
    )
    write_parquet(
        tmp_path / "inbox" / "1.parquet",
        INVOICE_CHANGE_SCHEMA,
        [change(1, "A", "2025-07-01")],
    )
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "inbox"), INVOICE_CHANGE_SCHEMA
    )
    job_dir = str(tmp_path)
    UpsertStream(spark, job_dir).run(stream_df)
    assert [Path(path).exists() for path in scratch_dirs] == [False]
    with pytest.raises(ValueError, match="other settings"):
        UpsertStream(spark, job_dir, Settings(date(2025, 7, 31))).start(stream_df)
