"""Measure shuffle writes using the task metrics in Spark's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    rows: int = 0
    size: int = 0


@contextmanager
def measure_shuffle(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield the rows and bytes shuffled by this thread's jobs in the block, populated on exit."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    shuffle_metrics = ShuffleMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield shuffle_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    )
    for stage_id in {sid for job in jobs for sid in job.stageIds}:
        try:
            stage_metrics = status_store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # While other threads run queries, Spark may evict a stage from the store at any time.
            if (
                error.java_exception.getClass().getSimpleName()
                != "NoSuchElementException"
            ):
                raise
            continue
        shuffle_metrics.rows += stage_metrics.shuffleWriteRecords()
        shuffle_metrics.size += stage_metrics.shuffleWriteBytes()
