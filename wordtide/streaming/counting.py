"""Streaming word count: count the words in each batch, preview the counts, and store one cell per word."""

import time
from collections.abc import Callable
from contextlib import ExitStack, suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import batch_time
from wordtide.functions.text import split_words
from wordtide.operators.cells import encode_cells
from wordtide.operators.words import count_words, fail_on_null_values, words
from wordtide.store.cell_files import ConcurrentRewriteError
from wordtide.store.cell_store import CellStore
from wordtide.store.client import ConnectionFactory, put_cells
from wordtide.store.period_log import Span
from wordtide.store.workspace import cached
from wordtide.streaming.job import QUERY_DEFAULTS, StreamJob
from wordtide.streaming.preview import print_preview


def trigger_time() -> Column:
    """Return the processing time for use as the batch time, which makes each trigger its own batch.

    Spark checkpoints the trigger timestamp, so a retried batch keeps its row key.
    """
    return F.unix_millis(F.current_timestamp())


class CountJob(StreamJob):
    """Stores each batch of messages as one row of the store, with one cell per word.

    A batch's records may be spread over any number of triggers. Each trigger adds its counts to those
    stored by this job's earlier triggers and writes the totals, so the job needs no streaming state,
    drops no late records, and overwrites values that other runs wrote to the same cells. A trigger
    with only new batches, the usual case in a live run, reads nothing from the store. Otherwise it
    reads only the batches it updates.

    `clock` is the batch time expression, by default the end of the record's two-second arrival window.
    A null value fails the job unless `skip_nulls` is set. `show` receives each trigger's counts, with
    messages that have no words counted under a null word. With `connect`, cells are also written to a live store.

    With `compact_every`, the store's log is compacted into its base every N triggers, so a read merges
    at most N triggers' writes. The job does not delete superseded files.
    """

    # The source is pruned to these columns and those that `clock` needs.
    message_columns: tuple[str, ...] = ("msg_value",)
    # Keep input partitions small: a task's per-cell counts take many times the stored size of its messages.
    query_defaults = QUERY_DEFAULTS | {"spark.sql.files.maxPartitionBytes": "16m"}

    def __init__(
        self,
        messages: DataFrame,
        store: CellStore,
        folder: str,
        *,
        clock: Column | None = None,
        skip_nulls: bool = False,
        show: Callable[[DataFrame], None] | None = print_preview,
        connect: ConnectionFactory | None = None,
        compact_every: int | None = None,
    ):
        if compact_every is not None and compact_every < 1:
            raise ValueError("compactions must be at least one trigger apart")
        source_df = messages if skip_nulls else fail_on_null_values(messages)
        batch_time_col = batch_time() if clock is None else clock.alias("batch_time_ms")
        super().__init__(
            source_df.select(*store.owners, batch_time_col, *self.message_columns),
            folder,
        )
        self.store = store
        self.show = show
        self.connect = connect
        self.compact_every = compact_every
        self._reached_before: dict[int, int] = {}

    def process(self, df: DataFrame, trigger_id: int) -> None:
        self._write_counts(df, trigger_id)
        if self.compact_every and (trigger_id + 1) % self.compact_every == 0:
            # A conflict with another job's compaction should not fail the query.
            with suppress(ConcurrentRewriteError):
                self.store.rewrite()

    def result(self) -> DataFrame:
        return self.store.cells()

    def _write_counts(self, df: DataFrame, trigger_id: int) -> None:
        # The query ID is tied to the checkpoint, so trigger IDs are monotonic for a given writer ID.
        writer_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        group_cols = [*self.store.owners, "batch_time_ms"]
        span = None
        previous_counts = None
        # Spark cannot cache a micro-batch that comes directly from a sort-merge join, but it can cache a projection.
        messages = df.select(*group_cols, F.col("msg_value").cast("string"))
        with ExitStack() as stack:
            if trigger_id > 0:
                span = Span.of_batches(
                    stack.enter_context(cached(messages)), F.col("batch_time_ms")
                )
                if span is None:
                    return
                previous_counts = self._earlier_counts(span, writer_id, trigger_id)
            counts = _compute_word_counts(
                messages, group_cols, previous_counts, trigger_id
            )
            if self.show or self.connect:
                stack.enter_context(cached(counts))
            if self.show:
                self.show(counts.drop("is_stored"))
            cells = encode_cells(counts.filter(F.col("word").isNotNull()))
            if self.connect:
                put_cells(cells, self.connect)
            self.store.write(
                cells.filter(~F.col("is_stored")), writer_id, trigger_id, span
            )

    def _earlier_counts(
        self, span: Span, writer_id: str, trigger_id: int
    ) -> DataFrame | None:
        """Return the counts this job has stored for the batches in `span`, or None if they are all new.

        The job tracks a high-water mark of its batch times, loaded from the store once after each start.
        """
        high_water_mark = self._reached_before.get(trigger_id)
        if high_water_mark is None:
            high_water_mark = self.store.reached_by(writer_id, span.first)
        self._reached_before = {trigger_id + 1: max(high_water_mark, span.last)}
        return (
            None
            if high_water_mark < span.first
            else self.store.counts_written_by(
                writer_id, trigger_id, span.until(high_water_mark)
            )
        )


def _compute_word_counts(
    messages: DataFrame,
    group_cols: list[str],
    previous_counts: DataFrame | None,
    trigger_id: int,
) -> DataFrame:
    """Compute `n` and `written_at` for each word in the messages, merging previous counts in the same shuffle.

    `is_stored` flags totals already written by a previous attempt at this trigger.
    """
    now = F.timestamp_millis(F.lit(time.time_ns() // 1_000_000))
    if previous_counts is None:
        counts = count_words(messages, *group_cols, split=_words_or_null)
        return counts.withColumns({"written_at": now, "is_stored": F.lit(False)})
    combined_df = words(messages, *group_cols, split=_words_or_null).unionByName(
        previous_counts, allowMissingColumns=True
    )
    totals = combined_df.groupBy(*group_cols, "word").agg(
        F.count_if(F.col("trigger_id").isNull()).alias("new_n"),
        F.max_by("n", "trigger_id").alias("earlier_n"),
        # A retried trigger reads its own total, which may be the only version left after compaction.
        (F.max("trigger_id") == trigger_id).alias("includes_this"),
        F.max("written_at").alias("earlier_at"),
    )
    increment = F.when(F.col("includes_this"), 0).otherwise(F.col("new_n"))
    return totals.filter(F.col("new_n") > 0).select(
        *group_cols,
        "word",
        (increment + F.coalesce("earlier_n", F.lit(0))).alias("n"),
        # The new total must supersede the previous one, even after a restart on a host whose clock is behind.
        F.greatest(now, F.timestamp_millis(F.unix_millis("earlier_at") + 1)).alias(
            "written_at"
        ),
        F.col("includes_this").eqNullSafe(True).alias("is_stored"),
    )


def _words_or_null(line: Column) -> Column:
    return F.coalesce(split_words(line), F.array(F.lit(None).cast("string")))
