"""Helpers for measuring the rows that Spark jobs read, shuffle and write, in total and per task."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from tallygrid.settings import BROADCAST_BYTES, TASK_ROWS


@dataclass
class LoadMetrics:
    """Rows scanned, rows shuffled or written, and any stage's highest mean shuffle read per task."""

    rows_read: int = 0
    rows_moved: int = 0
    rows_per_task: float = 0


def make_constrained_session(spark: SparkSession, task_rows: int) -> SparkSession:
    """Create a session with two shuffle partitions and a broadcast threshold of zero."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set(BROADCAST_BYTES.key, 0)
    session.conf.set(TASK_ROWS.key, task_rows)
    return session


@contextmanager
def measured(spark: SparkSession) -> Iterator[LoadMetrics]:
    """Yield metrics for the jobs run inside the `with` block. Values are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = LoadMetrics()
    sc.setJobGroup(job_group, job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics.rows_read = sum(s.inputRecords() for s in stages)
    metrics.rows_moved = sum(
        s.shuffleWriteRecords() + s.outputRecords() for s in stages
    )
    metrics.rows_per_task = max(
        s.shuffleReadRecords() / max(s.numTasks(), 1) for s in stages
    )
