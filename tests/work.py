"""Collect metrics from Spark's status store for the jobs triggered by a call."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    """Spark job metrics. ``skewed_rows`` is the most shuffle rows a task read above its stage mean."""

    shuffled_rows: int
    written_rows: int
    skewed_rows: int
    read_bytes: int
    read_rows: int


def measure(spark: SparkSession, action: Callable[[], object]) -> JobMetrics:
    jvm_context = spark.sparkContext._jsc.sc()
    status_store = jvm_context.statusStore()

    def get_next_job_id() -> int:
        return jvm_context.dagScheduler().numTotalJobs()

    first_job_id = get_next_job_id()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, range(first_job_id, get_next_job_id())))
    shuffled_rows = written_rows = max_skew = read_bytes = read_rows = 0
    for stage_id in {job_stage_id for job in jobs for job_stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id) is None:
            continue
        stage = status_store.lastStageAttempt(stage_id)
        shuffled_rows = shuffled_rows + stage.shuffleWriteRecords()
        written_rows = written_rows + stage.outputRecords()
        read_bytes = read_bytes + stage.inputBytes()
        read_rows = read_rows + stage.inputRecords()
        if stage.shuffleReadRecords() > max_skew:
            tasks = status_store.taskList(stage_id, stage.attemptId(), stage.numTasks())
            task_metrics = (
                tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
            )
            rows_per_task = [
                metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics
            ]
            max_skew = max(
                max_skew, max(rows_per_task) - sum(rows_per_task) // len(rows_per_task)
            )
    return JobMetrics(shuffled_rows, written_rows, max_skew, read_bytes, read_rows)
