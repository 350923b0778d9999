"""End-to-end CLI tests, from argument parsing to stored output."""

import re

import pytest

from duebook.cli import main
from duebook.schema import INVOICE_SCHEMA, INVOICE_CHANGE_SCHEMA, PAYMENT_SCHEMA
from duebook.sources.csv_files import read_enriched_csv, write_csv
from tests.builders import (
    PAID,
    change,
    make_invoice_rows,
    invoices,
    payment,
    values,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_and_read(*args):
        output = str(tmp_path_factory.mktemp("result") / "rows")
        main([*map(str, args), "--output", output])
        return spark.read.parquet(output)

    return run_and_read


@pytest.fixture
def export(tmp_path):
    write_parquet(
        tmp_path / "export.parquet",
        INVOICE_SCHEMA,
        make_invoice_rows({}, {"currency": "GBP"}),
    )
    return tmp_path / "export.parquet"


@pytest.fixture
def feed(tmp_path):
    change_rows = [change(1, "I0", "2025-07-01", **PAID)]
    write_parquet(tmp_path / "feed" / "1.parquet", INVOICE_CHANGE_SCHEMA, change_rows)
    return tmp_path / "feed"


def test_csv_commands(spark, tmp_path, run):
    source = tmp_path / "export"
    target = tmp_path / "enriched"
    write_csv(invoices(spark, {"currency": "GBP"}).coalesce(1), str(source))
    run("enrich", source, target, "--snapshot", "2025-08-01", "--rate", "GBP=1.25")
    enriched_df = read_enriched_csv(spark, str(target))
    assert values(enriched_df, "days_past_due", "outstanding_amount_usd") == [(12, 125)]
    assert run("analyse", target, tmp_path / "reports").count() == 8
    assert values(
        run("sql", target, "SELECT days_past_due FROM ap_data", "--enriched")
    ) == [(12,)]
    assert run("compare", source, source, tmp_path / "comparison").isEmpty()
    write_parquet(tmp_path / "paid.parquet", PAYMENT_SCHEMA, [payment(1, 30)])
    statements_df = run(
        "statements", source, tmp_path / "paid.parquet", tmp_path / "statements"
    )
    assert sorted(values(statements_df, "balance")) == [-30, 100]
    assert run("ingest", source, tmp_path / "intake").isEmpty()


def test_reporting_commands(tmp_path, data_dir, run, export):
    assert run("dashboard", export, tmp_path / "views", "--format", "csv").count() == 9
    history_df = run("month-end", export, tmp_path / "closes", "2025-07-31")
    assert values(history_df, "overdue_count") == [2]
    query = "SELECT sum(invoice_amount_usd) AS usd FROM ap_data"
    assert values(run("sql", export, query, "--rate", "GBP=2"), "usd") == [300]
    assert "USD" in values(
        run("query", "currency_mix", data_dir / "sf0.001"), "currency"
    )


@pytest.mark.parametrize("options", [[], ["--enriched"]])
def test_merge_command(tmp_path, run, export, feed, options):
    merged_df = run("merge", feed, tmp_path / "table", "--export", export, *options)
    assert sorted(values(merged_df, "status")) == ["Open", "Paid"]


def test_stream_commands(tmp_path, run, export, feed):
    options = "--export", export, "--snapshot", "2025-08-31"
    exposure_df = run(
        "stream", "overdue-exposure", feed, tmp_path / "exposure", *options
    )
    assert values(exposure_df, "overdue_invoices") == [1]

    bank_dir = tmp_path / "bank"
    write_parquet(
        bank_dir / "1.parquet",
        PAYMENT_SCHEMA,
        [payment(7, 100, "2025-07-02", invoice_num="I0")],
    )
    confirmed_df = run(
        "stream",
        "payment-confirmation",
        feed,
        tmp_path / "paid",
        "--payments",
        bank_dir,
    )
    assert values(confirmed_df, "update_id", "payment_id") == [(1, 7)]


def test_query_command_applies_snapshot_and_rate_options(tmp_path, run):
    write_parquet(
        tmp_path / "ap_invoices.parquet",
        INVOICE_SCHEMA,
        make_invoice_rows({"currency": "GBP"}),
    )
    aging_df = run(
        "query",
        "aging_summary",
        tmp_path,
        "--snapshot",
        "2025-08-31",
        "--rate",
        "GBP=2",
    )
    assert values(aging_df) == [("31-60 Days", 1, 200)]


def test_history_and_sketch_commands(tmp_path, run, export, feed):
    assert values(run("history", feed, tmp_path / "history"), "status") == ["Paid"]
    assert run("history", feed, tmp_path / "history", "--at", "2025-06-30").isEmpty()
    active_vendors_df = run("active-vendors", export, tmp_path / "sketches", "2025-06")
    assert values(active_vendors_df, "month_vendors") == [2]


def test_model_command_requires_training_and_reuses_saved_model(
    tmp_path, run, export, capsys
):
    command = "model", "hold-risk", export, tmp_path / "model"
    with pytest.raises(SystemExit):
        run(*command)
    assert "Train it first" in capsys.readouterr().err
    assert values(run(*command, "--train"), "hold_score") == values(
        run(*command), "hold_score"
    )


@pytest.mark.parametrize("command", ["query", "stream", "model"])
def test_help_describes_choices(capsys, command):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert re.search(
        r"^[\w-]*payment[\w-]*\n    \w.*\.$", capsys.readouterr().out, re.MULTILINE
    )


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["analyse", str(tmp_path / "absent"), str(tmp_path)])
    assert exc_info.value.code == 1
    assert "Run the enrichment job first" in capsys.readouterr().err
