"""A durable, deduplicated archive of the message stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import HOUR_MS, round_down
from wordtide.functions.text import byte_length
from wordtide.operators.log import arrival_ms
from wordtide.sources.tables import PARTITION_KEY, RECORD_KEY
from wordtide.store.archive import MessageArchive
from wordtide.store.period_log import Span
from wordtide.store.workspace import cached
from wordtide.streaming.job import StreamJob

RECORDS_PER_BLOCK = 2**15


class ArchiveJob(StreamJob):
    """Archives raw records, partitioned by topic and arrival hour, and tracks their delivery counts.

    A duplicate has the same arrival time as its original, so deduplication checks only the archived keys for
    that time, however late the duplicate is. The same check prevents a retried trigger from duplicating records.
    """

    def __init__(self, messages: DataFrame, folder: str):
        super().__init__(messages.select("*", arrival_ms()), folder)
        self.archive = MessageArchive(self.spark, folder)

    def process(self, df: DataFrame, trigger_id: int) -> None:
        records = self.archive.records
        # An offset block is bounded in size, co-locates duplicates and spans few output partitions.
        offset_block = round_down(F.col("msg_offset"), RECORDS_PER_BLOCK)
        partitioned_df = df.withColumn("block", offset_block).repartition(
            *PARTITION_KEY, "block"
        )
        deduplicated_df = partitioned_df.groupBy(*partitioned_df.columns).agg(
            F.count("*").alias("n_deliveries")
        )
        deduplicated_df = deduplicated_df.drop("block").withColumn(
            "trigger_id", F.lit(trigger_id)
        )
        if records.log.is_empty():
            records.log.append(deduplicated_df, as_divided=True)
            return
        with cached(deduplicated_df):
            if span := Span.touched(deduplicated_df, "arrival_ms"):
                archived_df = records.read(span)
                previous_triggers_df = archived_df.filter(
                    ~F.col("trigger_id").eqNullSafe(trigger_id)
                )
                self.archive.redeliveries.log.append(
                    deduplicated_df.join(
                        previous_triggers_df, list(RECORD_KEY), "left_semi"
                    )
                )
                records.log.append(
                    deduplicated_df.join(archived_df, list(RECORD_KEY), "left_anti")
                )

    def result(self) -> DataFrame:
        """Return the archived records."""
        return self.archive.records.read().drop(
            "arrival_ms", "trigger_id", "n_deliveries"
        )


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Summarize record counts, byte sizes and arrival time ranges per topic and hour."""
    hour = round_down(F.unix_millis("arrival_time"), HOUR_MS).alias("hour_start_ms")
    return archive.groupBy("topic", hour).agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("msg_value").isNull()).alias("n_null_values"),
        F.sum(byte_length(F.col("msg_key"))).alias("key_bytes"),
        F.sum(byte_length(F.col("msg_value"))).alias("value_bytes"),
        F.unix_millis(F.min("arrival_time")).alias("first_arrival_ms"),
        F.unix_millis(F.max("arrival_time")).alias("last_arrival_ms"),
    )
