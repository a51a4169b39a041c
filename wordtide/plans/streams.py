"""Streaming jobs other than the per-batch counts. Each replays an archived table until the input is exhausted.

To run a job continuously, pass a live stream to its class in `wordtide.streaming` and call `start`.
"""

from pyspark.sql import DataFrame, SparkSession

from wordtide.sources.replay import replay, replay_in_parts
from wordtide.sources.tables import (
    CELL_WRITES,
    CONSUMER_GROUPS,
    MESSAGES,
    OFFSET_COMMITS,
    TOPICS,
    WATCH_RULES,
)
from wordtide.store.workspace import resolve_output_dir
from wordtide.streaming.activity import NewWordsJob, SenderSessionsJob, WatchAlertsJob
from wordtide.streaming.commit_delay import CommitDelayJob
from wordtide.streaming.recovery import TRIGGERS_FOR_STOP, run_with_stop
from wordtide.streaming.retraction import CompactedCountsJob, StoreRollupJob
from wordtide.streaming.totals import DecayedScoreJob, RunningTotalsJob
from wordtide.streaming.windows import EventTimeJob, SlidingWindowJob


def stream_record_time_counts(
    spark: SparkSession, data_dir: str, triggers: int = 2, output: str | None = None
) -> DataFrame:
    """Count words by event time, separating out records that are late, future-dated or missing a timestamp."""
    output_dir = resolve_output_dir(spark, output, "record_time")
    return EventTimeJob(
        replay_in_parts(spark, MESSAGES, data_dir, output_dir, triggers), output_dir
    ).run()


def stream_sliding_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words over a 30-second window that slides every 10 seconds."""
    return SlidingWindowJob(
        replay(spark, MESSAGES, data_dir), resolve_output_dir(spark, output, "sliding")
    ).run()


def stream_running_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of running totals per word across a restart."""
    output_dir = resolve_output_dir(spark, output, "totals")
    messages_df = replay_in_parts(
        spark, MESSAGES, data_dir, output_dir, TRIGGERS_FOR_STOP
    )
    return run_with_stop(RunningTotalsJob(messages_df, output_dir))


def stream_decayed_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an exponentially decayed popularity score per word, with a five-minute half-life."""
    return DecayedScoreJob(
        replay(spark, MESSAGES, data_dir), resolve_output_dir(spark, output, "scores")
    ).run()


def stream_new_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit words when they first appear in a topic or reappear after 30 minutes of inactivity."""
    return NewWordsJob(
        replay(spark, MESSAGES, data_dir),
        resolve_output_dir(spark, output, "new_words"),
    ).run()


def stream_watch_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert once per run of consecutive minutes in which a watched word reaches its threshold, across a restart."""
    output_dir = resolve_output_dir(spark, output, "alerts")
    messages_df = replay_in_parts(
        spark, MESSAGES, data_dir, output_dir, TRIGGERS_FOR_STOP
    )
    return run_with_stop(
        WatchAlertsJob(messages_df, WATCH_RULES.read(spark, data_dir), output_dir)
    )


def stream_sender_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count messages and words per sender session instead of per fixed batch."""
    return SenderSessionsJob(
        replay(spark, MESSAGES, data_dir), resolve_output_dir(spark, output, "sessions")
    ).run()


def stream_compacted_counts(
    spark: SparkSession, data_dir: str, triggers: int = 2, output: str | None = None
) -> DataFrame:
    """Count words in each key's latest value in compacted topics, retracting the counts of superseded values."""
    output_dir = resolve_output_dir(spark, output, "compacted")
    messages_df = replay_in_parts(spark, MESSAGES, data_dir, output_dir, triggers)
    return CompactedCountsJob(
        messages_df, TOPICS.read(spark, data_dir), output_dir
    ).run()


def stream_store_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the store's write log and keep per-minute totals correct across overwrites and a restart."""
    output_dir = resolve_output_dir(spark, output, "rollup")
    writes_df = replay_in_parts(
        spark, CELL_WRITES, data_dir, output_dir, TRIGGERS_FOR_STOP
    )
    return run_with_stop(StoreRollupJob(writes_df, output_dir))


def stream_commit_delay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match messages to offset commits to measure each consumer group's commit delay."""
    job = CommitDelayJob(
        replay(spark, MESSAGES, data_dir),
        replay(spark, OFFSET_COMMITS, data_dir),
        CONSUMER_GROUPS.read(spark, data_dir),
        resolve_output_dir(spark, output, "delays"),
    )
    return job.run()
