"""Word counts over event-time batches and sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE_MS, batch_time, period_end
from wordtide.operators.words import count_words
from wordtide.store.filesystem import Folder
from wordtide.store.keyed_table import KeyedTable
from wordtide.store.workspace import cached
from wordtide.streaming.job import StreamJob


class EventTimeJob(StreamJob):
    """Counts words per event-time batch, updating stored counts as more records arrive.

    Lateness is measured against each record's own arrival time rather than the maximum event time seen, so one
    clock that is years ahead cannot make all other records late. Records whose event and arrival times differ by
    more than `tolerance_ms`, or that lack a timestamp, are quarantined in `set_aside/trigger=<id>` with a `reason`.
    """

    def __init__(
        self, messages: DataFrame, job_dir: str, tolerance_ms: int = MINUTE_MS
    ):
        delay = F.unix_millis("arrival_time") - F.unix_millis("record_time")
        rejection_reason = (
            F.when(delay.isNull(), "undated")
            .when(delay > tolerance_ms, "late")
            .when(delay < -tolerance_ms, "early")
        )
        super().__init__(messages.withColumn("reason", rejection_reason), job_dir)
        self.set_aside = Folder(self.spark, f"{job_dir}/set_aside")
        self.counts = KeyedTable(
            self.spark,
            f"{job_dir}/counts",
            "batch_time_ms bigint, word string",
            "n bigint",
            "batch_time_ms",
        )

    def process(self, batch_df: DataFrame, trigger_id: int) -> None:
        is_valid = F.col("reason").isNull()
        with cached(batch_df):
            self.set_aside.publish(f"trigger={trigger_id}", batch_df.filter(~is_valid))
            self.counts.add(
                count_words(batch_df.filter(is_valid), batch_time("record_time")),
                trigger_id,
            )

    def result(self) -> DataFrame:
        return self.counts.read()


class SlidingWindowJob(StreamJob):
    """Counts words in sliding windows of `length_ms` that advance every `slide_ms`.

    Counts are pre-aggregated per slide interval and then exploded across the overlapping windows.
    """

    def __init__(
        self,
        messages: DataFrame,
        job_dir: str,
        length_ms: int = 30_000,
        slide_ms: int = 10_000,
    ):
        if length_ms % slide_ms:
            raise ValueError("the window length must be a multiple of the slide")
        slide_end = period_end("arrival_time", slide_ms).alias("slide_end_ms")
        super().__init__(messages.select(slide_end, "msg_value"), job_dir)
        self.window_ends = F.array(
            *[F.col("slide_end_ms") + shift for shift in range(0, length_ms, slide_ms)]
        )
        self.counts = KeyedTable(
            self.spark,
            f"{job_dir}/counts",
            "window_end_ms bigint, word string",
            "n bigint",
            "window_end_ms",
        )

    def process(self, batch_df: DataFrame, trigger_id: int) -> None:
        exploded_counts = count_words(batch_df, "slide_end_ms").withColumn(
            "window_end_ms", F.explode(self.window_ends)
        )
        self.counts.add(
            exploded_counts.groupBy("window_end_ms", "word").agg(F.sum("n").alias("n")),
            trigger_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read()
