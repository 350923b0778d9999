"""Tests that a micro-batch of inserts is checked for duplicates on the executors."""

from duebook.streaming.duplicate_alerts import DuplicateAlertStream
from tests.builders import change, changes, values
from tests.traffic import traffic, with_incompressible_vendor_names


def test_batch_rows_are_not_collected_to_driver(spark, tmp_path):
    inserts_df = changes(
        spark, *[change(n, f"N{n}", "2025-07-01", "I") for n in range(200)]
    )
    batch_df = with_incompressible_vendor_names(inserts_df, tmp_path / "batch", 8000)
    batch_df = batch_df.withColumn("vendor_num", batch_df.vendor_name)
    job = DuplicateAlertStream(spark, str(tmp_path / "job"))
    job.load(batch_df.where("update_id = 7").replace("N7", "earlier", "invoice_num"))
    with traffic(spark) as metrics:
        job.process(batch_df, "1")
    assert values(job.read(), "update_id", "match_count", "first_match") == [
        (7, 1, "earlier")
    ]
    assert 0 < metrics["to_driver"] < 200 * 8000 / 2
