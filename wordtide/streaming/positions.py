"""Word count jobs that resume from a consumer group's committed offsets and commit after every write."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import word_total
from wordtide.operators.words import lines
from wordtide.sources.tables import PARTITION_KEY, RECORD_KEY
from wordtide.store.cell_store import CellStore
from wordtide.store.keyed_table import KeyedTable
from wordtide.store.positions import OffsetTable
from wordtide.store.workspace import cached
from wordtide.streaming.counting import CountJob, trigger_time


class OffsetCommitJob(CountJob):
    """Counts words by processing time from a source with per-partition ordering, such as Kafka.

    Offsets are committed after the cells are written, so they never run ahead of the store. Restarting from
    offsets alone may double-count the last micro-batch; restarting with the checkpoint as well does not.
    """

    message_columns = (*RECORD_KEY, "msg_value")

    def __init__(
        self,
        messages: DataFrame,
        store: CellStore,
        job_dir: str,
        positions: OffsetTable,
        group_name: str,
        **options,
    ):
        super().__init__(messages, store, job_dir, clock=trigger_time(), **options)
        self.positions = positions
        self.group_name = group_name

    def process(self, batch_df: DataFrame, trigger_id: int) -> None:
        # Spark cannot cache a micro-batch that comes directly from a sort-merge join, so cache a projection of it.
        with cached(
            batch_df.withColumn("position", F.col("msg_offset") + 1)
        ) as consumed_df:
            super().process(consumed_df, trigger_id)
            self.positions.commit(
                self.group_name, self.reached(consumed_df, trigger_id)
            )

    def reached(self, consumed_df: DataFrame, trigger_id: int) -> DataFrame:
        """Return each partition's offset to commit as `position`. All earlier records have been written."""
        return consumed_df.groupBy(*PARTITION_KEY).agg(
            F.max("position").alias("position")
        )


class OffsetRangesJob(OffsetCommitJob):
    """Counts words in the archived records within `ranges`, as returned by `compute_offset_ranges`.

    Archived records are unordered, so a partition's committed offset stays at the start of its range until
    every record in the range is written, and then advances to the end.
    """

    def __init__(
        self,
        messages: DataFrame,
        ranges: DataFrame,
        store: CellStore,
        job_dir: str,
        *args,
        **options,
    ):
        in_range = (F.col("msg_offset") >= F.col("from_offset")) & (
            F.col("msg_offset") < F.col("until_offset")
        )
        in_range_df = messages.join(ranges, list(PARTITION_KEY)).filter(in_range)
        super().__init__(in_range_df, store, job_dir, *args, **options)
        self.ranges = ranges
        self.tally = KeyedTable(
            self.spark,
            f"{job_dir}/tally",
            "topic string, partition_id bigint",
            "n_rows bigint, n_words bigint",
        )

    def reached(self, consumed_df: DataFrame, trigger_id: int) -> DataFrame:
        count_aggs = F.count("*").alias("n_rows"), F.sum(
            word_total(F.col("line"))
        ).alias("n_words")
        self.tally.add(
            lines(consumed_df, *PARTITION_KEY).groupBy(*PARTITION_KEY).agg(*count_aggs),
            trigger_id,
        )
        is_complete = F.col("n_rows") >= F.col("n_wanted")
        commit_offset = F.when(is_complete, F.col("until_offset")).otherwise(
            F.col("from_offset")
        )
        return self._progress().select(*PARTITION_KEY, commit_offset.alias("position"))

    def report(self) -> DataFrame:
        """Return each partition's starting offset, committed offset, and row and word counts for this run."""
        committed_offsets = self.positions.read(self.group_name).withColumnRenamed(
            "position", "until_offset"
        )
        progress = (
            self._progress()
            .drop("until_offset")
            .join(committed_offsets, list(PARTITION_KEY))
        )
        return progress.select(
            *PARTITION_KEY, "from_offset", "until_offset", "n_rows", "n_words"
        )

    def _progress(self) -> DataFrame:
        return self.ranges.join(self.tally.read(), list(PARTITION_KEY), "left").fillna(
            0, ["n_rows", "n_words"]
        )
