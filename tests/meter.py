"""Helpers for measuring how many rows Spark stages read, shuffle and write."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class WorkloadMetrics:
    """Input, shuffle and file output row counts, shuffle bytes, and peak memory of the stage writing the most rows."""

    read: int = 0
    shuffled: int = 0
    written: int = 0
    shuffled_bytes: int = 0
    largest_write: int = 0
    held_by_largest_write: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield metrics that are populated when the block exits, aggregated over all stages run within it."""
    context = spark.sparkContext._jsc.sc()
    metrics = WorkloadMetrics()
    first_job = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job, context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.read += stage.inputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.written += stage.outputRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        if stage.outputRecords() > metrics.largest_write:
            metrics.largest_write, metrics.held_by_largest_write = (
                stage.outputRecords(),
                stage.peakExecutionMemory(),
            )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
