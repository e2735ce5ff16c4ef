"""Collect input and shuffle record counts for Spark jobs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class IOMetrics:
    """Input and shuffle write record counts."""

    read: int = 0
    shuffled: int = 0


@contextmanager
def effort_of(spark: SparkSession) -> Iterator[IOMetrics]:
    """Track I/O metrics for jobs run in the `with` block. The metrics are populated on exit."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = IOMetrics()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Stage info may be missing: long-running sessions evict skipped stages from the status store first.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.read += stage.inputRecords()
            metrics.shuffled += stage.shuffleWriteRecords()
