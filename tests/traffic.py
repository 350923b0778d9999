"""Test helpers for measuring the shuffle write size and driver result size of Spark jobs."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def traffic(spark):
    """Yield a Counter populated on exit with the block's ``shuffled`` and ``to_driver`` byte counts."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(shuffled=stage.shuffleWriteBytes(), to_driver=stage.resultSize())


def with_incompressible_vendor_names(df, output_dir, name_bytes):
    """Return a Parquet-backed copy of ``df`` with synthetic vendor names that resist shuffle compression."""
    digests_expr = (
        f"transform(sequence(1, {name_bytes // 32}), n -> md5(invoice_num || ' ' || n))"
    )
    long_names_df = df.selectExpr(
        "* EXCEPT (vendor_name)", f"array_join({digests_expr}, '') AS vendor_name"
    )
    long_names_df.select(*df.columns).coalesce(1).write.parquet(str(output_dir))
    return df.sparkSession.read.parquet(str(output_dir))
