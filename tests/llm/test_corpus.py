"""Test the utilities shared by the corpus operators."""

import pyarrow as pa

from duebook.llm.corpus import BATCH_ROWS, BATCH_ROWS_SETTING, use_small_batches
from tests.session_settings import configured


def test_small_batches_limit_batch_size_and_preserve_row_count(spark):
    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)]})

    use_small_batches(spark)
    texts = spark.range(1000, numPartitions=1).selectExpr("repeat('ka ', 3000) AS text")
    batches = texts.mapInArrow(count_batch_rows, "rows long").collect()
    assert max(batch.rows for batch in batches) == BATCH_ROWS
    assert sum(batch.rows for batch in batches) == 1000


def test_preserves_configured_batch_size(spark):
    with configured(spark, {BATCH_ROWS_SETTING: "50"}):
        use_small_batches(spark)
        assert spark.conf.get(BATCH_ROWS_SETTING) == "50"
