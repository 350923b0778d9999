"""Tests for the shuffle volume of the CSV-to-CSV enrichment job."""

from duebook.plans.enrichment_job import run_enrichment
from duebook.sources.csv_files import read_enriched_csv, write_csv
from tests.builders import invoices, values
from tests.traffic import traffic, with_incompressible_vendor_names


def test_only_final_sort_shuffles_full_rows(spark, tmp_path, as_if_large):
    source = str(tmp_path / "export")
    target = str(tmp_path / "enriched")
    invoices_df = invoices(spark, *[{"vendor_num": "V"}] * 2, *[{}] * 198)
    write_csv(
        with_incompressible_vendor_names(invoices_df, tmp_path / "rows", 8000), source
    )
    with traffic(spark) as metrics:
        run_enrichment(spark, source, target)
    flagged_df = read_enriched_csv(spark, target).where("duplicate_risk_flag")
    assert values(flagged_df, "invoice_num") == ["I1"]
    assert 0 < metrics["shuffled"] < 1.5 * 200 * 8000
