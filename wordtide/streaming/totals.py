"""All-time aggregates per word: running totals, time-decayed scores and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE_MS, batch_time, round_down
from wordtide.functions.text import nonempty_words
from wordtide.operators.sketches import (
    FREQUENT_WORD_COUNTERS,
    reduce_to_summary,
    build_task_summaries,
)
from wordtide.operators.words import words
from wordtide.store.keyed_table import KeyedTable
from wordtide.store.workspace import cached
from wordtide.streaming.job import StreamJob

# A weight of 2^512 multiplied by any count is still far from overflowing a double.
HALF_LIVES_PER_LANDMARK = 512


class RunningTotalsJob(StreamJob):
    """Maintains each word's total and its first and last batch times; each trigger upserts the changed words."""

    output_mode = "update"

    def __init__(self, messages: DataFrame, job_dir: str):
        totals = (
            words(messages, batch_time())
            .groupBy("word")
            .agg(
                F.count("*").alias("total"),
                F.min("batch_time_ms").alias("first_batch_ms"),
                F.max("batch_time_ms").alias("last_batch_ms"),
            )
        )
        super().__init__(totals, job_dir)
        self.totals = KeyedTable(
            self.spark,
            f"{job_dir}/totals",
            "word string",
            "total bigint, first_batch_ms bigint, last_batch_ms bigint",
        )

    def process(self, batch_df: DataFrame, trigger_id: int) -> None:
        self.totals.upsert(batch_df, trigger_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class DecayedScoreJob(StreamJob):
    """Maintains a score per word in which each occurrence decays exponentially with a given half-life.

    Uses forward decay (Cormode et al., 2009): instead of decaying all scores over time, later occurrences
    get larger weights, so a score is an order-independent sum. The landmark time resets periodically,
    about every two days at the default half-life, to prevent the weights from overflowing.
    """

    output_mode = "update"

    def __init__(
        self, messages: DataFrame, job_dir: str, half_life_ms: int = 5 * MINUTE_MS
    ):
        time_ms = F.col("batch_time_ms")
        landmark_ms = round_down(time_ms, HALF_LIVES_PER_LANDMARK * half_life_ms)
        weighted_df = messages.withColumn("batch_time_ms", batch_time()).withColumns(
            {
                "era_start_ms": landmark_ms,
                "weight": F.pow(2.0, (time_ms - landmark_ms) / half_life_ms),
            }
        )
        weight_sums = (
            words(
                weighted_df,
                "batch_time_ms",
                "era_start_ms",
                "weight",
                split=nonempty_words,
            )
            .groupBy("word", "era_start_ms")
            .agg(F.sum("weight").alias("weight"), F.max(time_ms).alias("last_batch_ms"))
        )
        super().__init__(weight_sums, job_dir)
        self.half_life_ms = half_life_ms
        self.weights = KeyedTable(
            self.spark,
            f"{job_dir}/weights",
            "word string, era_start_ms bigint",
            "weight double, last_batch_ms bigint",
        )

    def process(self, batch_df: DataFrame, trigger_id: int) -> None:
        self.weights.upsert(batch_df, trigger_id)

    def result(self) -> DataFrame:
        """Return each word's score as of the latest batch containing any word."""
        weights = self.weights.read()
        half_lives = (
            weights.agg(F.max("last_batch_ms")).scalar() - F.col("era_start_ms")
        ) / self.half_life_ms
        scores = weights.withColumn("score", F.pow(2.0, F.log2("weight") - half_lives))
        return scores.groupBy("word").agg(
            F.max("last_batch_ms").alias("last_batch_ms"), F.sum("score").alias("score")
        )


class HeavyHittersJob(StreamJob):
    """Tracks each topic's most frequent words with a fixed number of counters per topic."""

    def __init__(
        self,
        messages: DataFrame,
        job_dir: str,
        n_counters: int = FREQUENT_WORD_COUNTERS,
    ):
        super().__init__(messages.select("topic", "msg_value"), job_dir)
        self.n_counters = n_counters
        self.summaries = KeyedTable(
            self.spark,
            f"{job_dir}/summaries",
            "topic string",
            "topic_total bigint, counters array<struct<word:string,n:bigint>>",
        )

    def process(self, batch_df: DataFrame, trigger_id: int) -> None:
        stored_df = self.summaries.read(before=trigger_id)
        with cached(build_task_summaries(batch_df, self.n_counters)) as counts:
            is_total = F.col("word").isNull()
            merged_df = counts.filter(~is_total).unionByName(
                stored_df.select("topic", F.inline("counters"))
            )
            counters = reduce_to_summary(
                merged_df.groupBy("topic", "word").agg(F.sum("n").alias("n")),
                self.n_counters,
            )
            subtotals = (
                counts.filter(is_total)
                .select("topic", "n")
                .union(stored_df.select("topic", "topic_total"))
            )
            totals = subtotals.groupBy("topic").agg(F.sum("n").alias("topic_total"))
            self.summaries.upsert(totals.join(counters, "topic"), trigger_id)

    def result(self) -> DataFrame:
        """Return the words whose estimated count is at least the error bound, total / (counters + 1).

        Counters never overestimate, so the result includes every word whose true count exceeds twice the bound
        and none whose true count is below the bound.
        """
        counters = self.summaries.read().select(
            "topic", "topic_total", F.inline("counters")
        )
        heavy_hitters = counters.filter(
            F.col("n") * (self.n_counters + 1) >= F.col("topic_total")
        )
        return heavy_hitters.select(
            "topic", "word", F.col("n").alias("estimate"), "topic_total"
        )
