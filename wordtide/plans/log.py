"""Maintenance and monitoring jobs for the message log and its consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import byte_length
from wordtide.operators import consumers, log
from wordtide.sources.replay import replay_in_parts
from wordtide.sources.tables import (
    CONSUMER_GROUPS,
    MESSAGES,
    OFFSET_COMMITS,
    RECORD_KEY,
    TOPICS,
)
from wordtide.store.workspace import (
    resolve_output_dir,
    write_clean_and_quarantine,
    write_table,
)
from wordtide.streaming.archive import ArchiveJob, summarize_archive
from wordtide.streaming.recovery import TRIGGERS_FOR_STOP, run_with_stop


def batch_offset_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each batch's offset range per partition, so that any batch can be replayed."""
    return write_table(
        log.compute_batch_offset_ranges(MESSAGES.read(spark, data_dir)),
        resolve_output_dir(spark, output, "ranges"),
    )


def message_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive each stream record exactly once across a restart, and summarize the archive."""
    output_dir = resolve_output_dir(spark, output, "archive")
    job = ArchiveJob(
        replay_in_parts(spark, MESSAGES, data_dir, output_dir, TRIGGERS_FOR_STOP),
        output_dir,
    )
    return summarize_archive(run_with_stop(job))


def message_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split messages into clean and quarantine tables, and count them by topic and status."""
    validated_df = log.with_status(
        MESSAGES.read_checked(spark, data_dir), TOPICS.read(spark, data_dir)
    )
    stored_df = write_clean_and_quarantine(
        validated_df,
        F.col("status") == "ok",
        resolve_output_dir(spark, output, "messages"),
    )
    return stored_df.groupBy("topic", "status").agg(
        F.count("*").alias("n_rows"),
        F.sum(byte_length(F.col("msg_value"))).alias("value_bytes"),
    )


def deduplicated_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in deduplicated messages, and report the overcount caused by redeliveries and retries."""
    return log.count_deduplicated_words(MESSAGES.read(spark, data_dir))


def archive_cleanup(
    spark: SparkSession,
    data_dir: str,
    now_ms: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the archive with each topic's retention or compaction policy applied, and list the retained records."""
    retained_df = log.apply_cleanup(
        MESSAGES.read(spark, data_dir), TOPICS.read(spark, data_dir), now_ms
    )
    archive_df = write_table(retained_df, resolve_output_dir(spark, output, "archive"))
    return archive_df.select(
        *RECORD_KEY, F.octet_length("msg_value").cast("long").alias("value_bytes")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the log, which may cause undercounting."""
    return log.find_offset_gaps(
        MESSAGES.read(spark, data_dir), TOPICS.read(spark, data_dir)
    )


def offsets_for_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each minute and partition, return the offset to seek to when replaying the log from that minute."""
    return log.offsets_for_times(MESSAGES.read(spark, data_dir))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot partitions and the senders causing the skew; the largest partition determines batch runtime."""
    return log.compute_partition_load(MESSAGES.read(spark, data_dir))


def word_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an inverted index by batch and word, so that a count can be traced to its source messages."""
    return write_table(
        log.word_postings(MESSAGES.read(spark, data_dir)),
        resolve_output_dir(spark, output, "postings"),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's resume offset and lag per partition."""
    return consumers.compute_consumer_lag(
        MESSAGES.read(spark, data_dir),
        CONSUMER_GROUPS.read(spark, data_dir),
        OFFSET_COMMITS.read(spark, data_dir),
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct consumer lag at each offset commit."""
    return consumers.compute_lag_history(
        MESSAGES.read(spark, data_dir), OFFSET_COMMITS.read(spark, data_dir)
    )


def recounted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer group offset rewinds and count the words reprocessed as a result."""
    return consumers.count_reprocessed_words(
        MESSAGES.read(spark, data_dir), OFFSET_COMMITS.read(spark, data_dir)
    )
