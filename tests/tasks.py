"""Helpers for collecting task-level I/O and memory metrics from Spark jobs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def job_group(spark: SparkSession) -> Iterator[str]:
    """Assign jobs started in this context to a new job group and yield its ID."""
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield group_id
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def get_task_metrics(spark: SparkSession, *group_ids: str) -> list:
    """Return the metrics of every task in the job groups. A streaming query's group ID is its run ID."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id)
        for group_id in group_ids
        for job_id in tracker.getJobIdsForGroup(group_id)
    ]
    task_lists = [
        status_store.taskList(stage_id, 0, 2**20)
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}
    ]
    optional_metrics = [
        tasks.apply(index).taskMetrics()
        for tasks in task_lists
        for index in range(tasks.size())
    ]
    return [metrics.get() for metrics in optional_metrics if metrics.isDefined()]


def count_scanned_rows(spark: SparkSession, *group_ids: str) -> int:
    """Return the total number of input records read by scans in the job groups."""
    return sum(
        metrics.inputMetrics().recordsRead()
        for metrics in get_task_metrics(spark, *group_ids)
    )
