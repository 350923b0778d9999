"""Tests for column pruning when the narrow duplicate check scans a stored table."""

import re

import pytest

from duebook.enrichment import duplicate_risk
from duebook.enrichment.rules import parse_dates
from duebook.operators.predecessor import with_predecessor
from duebook.sources.scratch import store
from tests.builders import invoices, values


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_rows_without_ties_are_compared_on_four_columns(
    spark, tmp_path, as_if_large, monkeypatch, capsys, broadcast_limit
):
    def explain_and_add_predecessor(df, **kwargs):
        df.explain("formatted")
        return with_predecessor(df, **kwargs)

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(duplicate_risk, "with_predecessor", explain_and_add_predecessor)
    tied_rows = [
        {"invoice_num": "A", "vendor_num": "V", "vendor_name": name} for name in "ba"
    ]
    invoices_df = invoices(
        spark, *tied_rows, {"vendor_num": "V", "vendor_name": "c"}, *[{}] * 7
    )
    stored_df = store(parse_dates(invoices_df), str(tmp_path))
    flagged_df = duplicate_risk.flag_duplicate_risk(stored_df, narrow=True).where(
        "duplicate_risk_flag"
    )
    assert sorted(values(flagged_df, "vendor_name")) == ["b", "c"]

    scans = re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    comparison_columns = {"vendor_num", "posting_date", "invoice_num", "invoice_amount"}
    is_narrow = [
        set(re.findall(r"(\w+):", scan)) == comparison_columns
        for scan in scans
        if "vendor" in scan
    ]
    assert any(is_narrow) and is_narrow.count(False) == 1
