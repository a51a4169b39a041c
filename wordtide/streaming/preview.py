"""Preview the first ten word counts of each batch."""

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import batch_time
from wordtide.operators.ordered import top_k_per_group
from wordtide.operators.words import count_words
from wordtide.store.keyed_table import KeyedTable
from wordtide.streaming.job import StreamJob

PREVIEW_WORDS = 10


def preview(counts: DataFrame) -> DataFrame:
    """Return the first ten words of each batch in byte order, with a `has_more` flag for truncated batches."""
    has_more = F.count("word").over(Window.partitionBy("batch_time_ms")) > PREVIEW_WORDS
    candidates = _get_preview_candidates(counts).select(
        "batch_time_ms", "pos", "word", "n", has_more.alias("has_more")
    )
    return candidates.filter(F.col("pos") <= PREVIEW_WORDS)


def print_preview(counts: DataFrame) -> None:
    """Print one line per batch with its time and up to ten word counts. Null words are placeholders and are omitted."""
    pairs = F.sort_array(
        F.collect_list(F.when(F.col("word").isNotNull(), F.struct("word", "n")))
    )
    batches = preview(counts).groupBy("batch_time_ms", "has_more").agg(pairs)
    for batch_time_ms, has_more, word_counts in (
        batches.repartition(1).orderBy("batch_time_ms").toLocalIterator()
    ):
        print_batch(batch_time_ms, dict(word_counts), has_more)


def print_batch(
    batch_time_ms: int, word_counts: dict[str, int], has_more: bool = False
) -> None:
    print(
        f"Time: {batch_time_ms} ms",
        json.dumps(word_counts) + (" ..." if has_more else ""),
        flush=True,
    )


class PreviewJob(StreamJob):
    """Maintains the preview of each batch without storing the remaining counts.

    A word in the first k of a whole batch is also in the first k of any subset containing it, so summing
    the preview candidates from each trigger gives exact counts.
    """

    def __init__(self, messages: DataFrame, job_dir: str):
        super().__init__(messages.select(batch_time(), "msg_value"), job_dir)
        self.leading = KeyedTable(
            self.spark,
            f"{job_dir}/leading",
            "batch_time_ms bigint, word string",
            "n bigint",
            "batch_time_ms",
        )

    def process(self, batch_df: DataFrame, trigger_id: int) -> None:
        self.leading.add(
            _get_preview_candidates(count_words(batch_df, "batch_time_ms")), trigger_id
        )

    def result(self) -> DataFrame:
        return preview(self.leading.read())


def _get_preview_candidates(counts: DataFrame) -> DataFrame:
    """Return each batch's preview words, plus one extra to detect truncation."""
    return top_k_per_group(
        counts, ["batch_time_ms"], [F.asc_nulls_last("word")], PREVIEW_WORDS + 1
    )
