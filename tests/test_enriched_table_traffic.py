"""Tests for the enriched table at sizes where it avoids shuffling full rows."""

from duebook import enrich_invoices, schema
from duebook.enrichment.duplicate_risk import flag_duplicate_risk
from duebook.enrichment.rules import parse_dates
from duebook.operators import sieve
from duebook.plans.enriched_table import EnrichedTable
from tests.awkward_ledger import EdgeCaseLedger
from tests.builders import change, changes, create_df, invoices
from tests.comparison import assert_same_rows
from tests.traffic import traffic, with_incompressible_vendor_names


def test_narrow_duplicate_check_matches_full_check_on_ties_nulls_and_duplicates(
    spark, as_if_large
):
    shared_key = {"vendor_num": "T", "invoice_num": "A"}
    tie_cases_df = invoices(
        spark,
        shared_key | {"document_type": None, "invoice_amount": 1},
        *[shared_key | {"document_type": "DI", "invoice_amount": 2}] * 2,
        shared_key | {"invoice_num": "B", "invoice_amount": 1},
    )
    export_df = create_df(
        spark, schema.INVOICE_SCHEMA, EdgeCaseLedger(3).tables()["ap_invoices"]
    ).union(tie_cases_df)
    parsed_df = parse_dates(export_df.selectExpr("*", "'x' AS `a.note`"))
    narrow_df = flag_duplicate_risk(parsed_df, narrow=True)
    full_df = flag_duplicate_risk(parsed_df)
    assert narrow_df.dtypes == full_df.dtypes
    assert_same_rows(narrow_df.collect(), full_df.collect())


def test_load_and_update_shuffle_full_rows_once(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORDS", 1)
    rows = [
        {
            "vendor_num": f"V{vendor}",
            "posting_date": f"2025-0{3 + n}-{20 - n}",
            "invoice_amount": 100 if vendor in (0, 7) else n,
        }
        for vendor in range(50)
        for n in range(4)
    ]
    export_df = with_incompressible_vendor_names(
        invoices(spark, *rows), tmp_path / "export", 8000
    )
    insert_row = change(2, "new", "2025-07-01", "I", vendor_num="V7")
    table = EnrichedTable(spark, str(tmp_path / "table"))
    with traffic(spark) as metrics:
        table.load(export_df)
        table.apply(changes(spark, change(1, "I1", "2025-07-01", "D"), insert_row))
        stored_rows = table.read().collect()
    updated_df = export_df.where("invoice_num != 'I1'").union(
        changes(spark, insert_row).select(*schema.INVOICE_SCHEMA)
    )
    assert_same_rows(stored_rows, enrich_invoices(updated_df).collect())
    assert 0 < metrics["shuffled"] < 1.5 * 200 * 8000
