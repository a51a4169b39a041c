"""Fault injection for recovery testing: interrupt a job and resume it from its checkpoint."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from wordtide.streaming.job import StreamJob

# One trigger before the stop and one after it.
TRIGGERS_FOR_STOP = 2
# One committed trigger, one interrupted and one not yet started.
TRIGGERS_FOR_FAILURE = 3


class InjectedInterruption(RuntimeError):
    """Raised to terminate a query during a recovery test."""


def run_with_stop(job: StreamJob) -> DataFrame:
    """Stop a job after its first trigger, restart it, and return its final result. Nothing is reprocessed."""
    _run_until_interrupted(job, trigger_id=1, after_write=False)
    return job.run()


def run_with_failure(job: StreamJob) -> DataFrame:
    """Fail a job after its second write, restart it, and return its final result."""
    fail_after_write(job, trigger_id=1)
    return job.run()


def fail_after_write(job: StreamJob, trigger_id: int) -> bool:
    """Inject a worst-case failure: after a micro-batch is written but before Spark commits it.

    Returns whether the failure was injected. Any other failure propagates.
    """
    return _run_until_interrupted(job, trigger_id, after_write=True)


def _run_until_interrupted(job: StreamJob, trigger_id: int, after_write: bool) -> bool:
    interrupted = False

    def process_with_interruption(batch_df: DataFrame, current_id: int) -> None:
        nonlocal interrupted
        if current_id != trigger_id or after_write:
            job.process(batch_df, current_id)
        if current_id == trigger_id:
            interrupted = True
            raise InjectedInterruption(
                f"recovery drill: ending the query in trigger {trigger_id}"
            )

    try:
        job.start(process=process_with_interruption).awaitTermination()
    except StreamingQueryException:
        if not interrupted:
            raise
    return interrupted
