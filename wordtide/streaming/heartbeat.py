"""Per-batch heartbeats that distinguish an idle job from a hung one."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.cell_bytes import parse_batch_time
from wordtide.functions.clock import BATCH_MS, HOUR_MS, round_down
from wordtide.operators.cells import decode_cells
from wordtide.operators.ordered import with_running_aggregates
from wordtide.store.cell_store import CellStore
from wordtide.store.keyed_table import KeyedTable
from wordtide.store.period_log import Span
from wordtide.store.workspace import cached, materialize
from wordtide.streaming.counting import CountJob
from wordtide.streaming.preview import print_batch


def await_with_heartbeat(query: StreamingQuery, interval_ms: int = BATCH_MS) -> None:
    """Wait for a query to terminate, printing an empty batch for every interval with no input.

    A query that is stuck in a trigger prints nothing, so a missing heartbeat indicates a hang.
    """
    last_batch_id = None
    while not query.awaitTermination(interval_ms / 1000):
        progress = query.lastProgress
        status = query.status
        batch_id = (
            progress["batchId"]
            if progress and progress["numInputRows"]
            else last_batch_id
        )
        if (
            batch_id == last_batch_id
            and not status["isDataAvailable"]
            and not status["isTriggerActive"]
        ):
            print_batch(time.time_ns() // 1_000_000 // interval_ms * interval_ms, {})
        last_batch_id = batch_id


class HeartbeatJob(CountJob):
    """Counts words by arrival time and reports every batch from first to last, including empty ones."""

    def __init__(self, messages: DataFrame, store: CellStore, job_dir: str):
        super().__init__(messages, store, job_dir, skip_nulls=True, show=None)
        self.rows = KeyedTable(
            self.spark,
            f"{job_dir}/rows",
            "batch_time_ms bigint",
            "n_rows bigint",
            "batch_time_ms",
        )
        self._printed_until: int | None = None

    def process(self, batch_df: DataFrame, trigger_id: int) -> None:
        super().process(batch_df, trigger_id)
        with cached(
            batch_df.groupBy("batch_time_ms").agg(F.count("*").alias("n_rows"))
        ) as row_counts:
            self.rows.add(row_counts, trigger_id)
            self._print(row_counts)

    def result(self) -> DataFrame:
        """Return each batch's row, word and cell counts, and the time since the last batch containing a word."""
        time_ms = F.col("batch_time_ms")
        cells_by_batch = decode_cells(self.store.cells()).groupBy(
            parse_batch_time(F.col("row_key")).alias("batch_time_ms")
        )
        cell_stats = cells_by_batch.agg(
            F.sum("n").alias("n_words"), F.count("*").alias("n_cells")
        )
        batch_stats = materialize(
            self.rows.read().join(cell_stats, "batch_time_ms", "left"), "batches"
        )
        span = Span.of(batch_stats, time_ms) or Span(0, -1)
        time_spine = self.spark.range(span.first, span.last + 1, BATCH_MS).toDF(
            "batch_time_ms"
        )
        batches = time_spine.join(batch_stats, "batch_time_ms", "left").fillna(0)
        last_word_agg = F.max, F.when(F.col("n_words") > 0, time_ms)
        running_df = with_running_aggregates(
            batches,
            [],
            ["batch_time_ms"],
            round_down(time_ms, HOUR_MS),
            last_word_ms=last_word_agg,
        )
        return running_df.withColumn("idle_ms", time_ms - F.col("last_word_ms")).drop(
            "last_word_ms"
        )

    def _print(self, row_counts: DataFrame) -> None:
        """Print a line for each batch that received rows and each empty batch the stream has advanced past."""
        for batch_time_ms, n_rows in row_counts.orderBy(
            "batch_time_ms"
        ).toLocalIterator():
            if self._printed_until is not None:
                for empty_batch_ms in range(
                    self._printed_until + BATCH_MS, batch_time_ms, BATCH_MS
                ):
                    print(f"Time: {empty_batch_ms} ms 0 rows")
            print(f"Time: {batch_time_ms} ms {n_rows} rows", flush=True)
            self._printed_until = max(
                batch_time_ms, self._printed_until or batch_time_ms
            )
