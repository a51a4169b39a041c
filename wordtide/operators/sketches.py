"""Bounded-size sketches for approximate distinct counts, word frequencies and quantiles."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import HOUR_MS, arrival_minute, round_up
from wordtide.functions.text import nonempty_words
from wordtide.operators.ordered import top_k_per_group
from wordtide.operators.words import lines, words

# 2^13 registers: at most 8 KiB, with a standard error of about 1.2%.
DISTINCT_SKETCH_BITS = 13

# The probability of overestimating a count by total / 10000 is below (10000 / 65536)^4, or 0.06%.
COUNT_SKETCH_DEPTH = 4
COUNT_SKETCH_WIDTH = 2**16

# With 999 counters, a count is underestimated by at most 0.1% of the topic's total.
FREQUENT_WORD_COUNTERS = 999

QUANTILE_ACCURACY = 10_000
TIMESTAMP_TYPE_CREATE_TIME = 0


def build_vocabulary_sketches(messages: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the distinct words for each topic and minute."""
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    sketch = F.hll_sketch_agg(F.xxhash64("word"), DISTINCT_SKETCH_BITS)
    return (
        words(messages, "topic", arrival_minute())
        .groupBy("topic", "minute_end_ms")
        .agg(sketch.alias("sketch"))
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate each topic's distinct word count per minute, and per hour by merging the minute sketches."""
    minute = F.col("minute_end_ms")
    per_minute = sketches.select(
        F.lit("minute").alias("grain"), "topic", minute.alias("period_end_ms"), "sketch"
    )
    per_hour = sketches.groupBy(
        "topic", round_up(minute, HOUR_MS).alias("period_end_ms")
    ).agg(F.lit("hour").alias("grain"), F.hll_union_agg("sketch").alias("sketch"))
    return (
        per_minute.unionByName(per_hour)
        .withColumn("distinct_words", F.hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def build_count_min_sketch(messages: DataFrame) -> DataFrame:
    """Build a count-min sketch of all words as a bounded-size `(level, slot, n)` table.

    Each task holds and shuffles at most one sketch. Sketches of different inputs can be merged by element-wise sum.
    """
    return (
        words(messages)
        .select(_explode_sketch_slots())
        .groupBy("level", "slot")
        .agg(F.count("*").alias("n"))
    )


def estimate_word_counts(sketch: DataFrame, query_words: DataFrame) -> DataFrame:
    """Return an upper-bound `estimate` of each query word's count, along with the exact total word count."""
    total = (
        sketch.filter(F.col("level") == 0)
        .agg(F.coalesce(F.sum("n"), F.lit(0)))
        .scalar()
    )
    return (
        query_words.select("word", _explode_sketch_slots())
        .join(sketch, ["level", "slot"], "left")
        .groupBy("word")
        .agg(F.min(F.coalesce("n", F.lit(0))).alias("estimate"))
        .withColumn("total_words", total)
    )


def build_task_summaries(
    messages: DataFrame, n_counters: int = FREQUENT_WORD_COUNTERS
) -> DataFrame:
    """Build per-task Misra-Gries summaries as `(topic, word, n)`; rows with a null word hold the exact totals.

    Each task merges one Arrow batch at a time into at most `n_counters` counters per topic, so its
    memory use and output size are independent of the vocabulary size.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries: dict[str, pa.Table] = {}
        totals: dict[str, int] = {}
        for batch in batches:
            topics = batch["topic"].dictionary_encode(null_encoding="encode")
            for topic_index, topic in enumerate(topics.dictionary.to_pylist()):
                topic_words = (
                    batch["words"]
                    .filter(topics.indices.to_numpy() == topic_index)
                    .flatten()
                )
                totals[topic] = totals.get(topic, 0) + len(topic_words)
                new_counts = pa.table(
                    {"word": topic_words, "n": np.ones(len(topic_words), np.int64)}
                )
                combined = pa.concat_tables(
                    [summaries.get(topic, new_counts.slice(0, 0)), new_counts]
                )
                merged = combined.group_by("word", use_threads=False).aggregate(
                    [("n", "sum")]
                )
                counts = merged["n_sum"].to_numpy()
                if len(counts) > n_counters:
                    counts = (
                        counts - np.partition(counts, -n_counters - 1)[-n_counters - 1]
                    )
                summaries[topic] = pa.table(
                    {"word": merged["word"], "n": counts}
                ).filter(counts > 0)
        for topic, summary in summaries.items():
            rows = [*summary.to_pylist(), {"word": None, "n": totals[topic]}]
            schema = pa.schema(
                {"topic": pa.string(), "word": pa.string(), "n": pa.int64()}
            )
            yield pa.RecordBatch.from_pylist(
                [{"topic": topic, **row} for row in rows], schema
            )

    tokenized = lines(messages, "topic").select(
        "topic", nonempty_words(F.col("line")).alias("words")
    )
    return tokenized.mapInArrow(
        summarize_partition, "topic string, word string, n long"
    )


def reduce_to_summary(
    counts: DataFrame, n_counters: int = FREQUENT_WORD_COUNTERS
) -> DataFrame:
    """Reduce `(topic, word, n)` to a Misra-Gries summary with at most `n_counters` `counters` per topic.

    The largest count outside the top `n_counters` is subtracted from every count. The error stays within
    total / (n_counters + 1) regardless of the order in which summaries are merged and reduced.
    """
    top_counts = top_k_per_group(
        counts, ["topic"], [F.desc("n"), "word"], n_counters + 1
    )
    per_topic = top_counts.groupBy("topic").agg(
        F.collect_list(F.struct("word", "n")).alias("counters"),
        F.max(F.when(F.col("pos") > n_counters, F.col("n")).otherwise(0)).alias("cut"),
    )
    above_cutoff = F.filter("counters", lambda counter: counter["n"] > F.col("cut"))
    decremented = F.transform(
        above_cutoff,
        lambda counter: counter.withField("n", counter["n"] - F.col("cut")),
    )
    return per_topic.select("topic", decremented.alias("counters"))


def estimate_delay_quantiles(
    messages: DataFrame, per_mille: Sequence[int] = (10, 500, 900, 990, 999)
) -> DataFrame:
    """Estimate per-topic quantiles of the delay from producer timestamp to arrival, within 0.01% rank error."""
    delay = F.unix_millis("arrival_time") - F.unix_millis("record_time")
    timestamped = messages.filter(
        (F.col("timestamp_type") == TIMESTAMP_TYPE_CREATE_TIME)
        & F.col("record_time").isNotNull()
    )
    quantiles = timestamped.groupBy("topic").agg(
        F.percentile_approx(
            delay, [level / 1000 for level in per_mille], QUANTILE_ACCURACY
        ).alias("delays"),
        F.count("*").alias("n_rows"),
    )
    delay_by_quantile = F.map_from_arrays(F.lit(list(per_mille)), "delays")
    return quantiles.select(
        "topic", F.explode(delay_by_quantile).alias("per_mille", "delay_ms"), "n_rows"
    )


def _explode_sketch_slots() -> Column:
    """Explode to one row per count-min sketch level, with the slot that `word` hashes to at that level."""
    slots = [
        F.pmod(F.xxhash64(F.lit(level), "word"), F.lit(COUNT_SKETCH_WIDTH))
        for level in range(COUNT_SKETCH_DEPTH)
    ]
    return F.posexplode(F.array(*slots)).alias("level", "slot")
