"""Message decoding, tokenization and word counts. All steps except the aggregations also support streaming."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import BATCH_MS, batch_time
from wordtide.functions.text import (
    decode_text,
    is_malformed,
    reading_terms,
    split_lines,
    split_words,
)
from wordtide.sources.kafka import parse_topic_names
from wordtide.sources.tables import RECORD_KEY

Splitter = Callable[[Column], Column]


def subscribe(messages: DataFrame, topic_list: str | None) -> DataFrame:
    """Filter messages to the topics in a comma-separated list. Duplicate topic names are ignored."""
    return messages.filter(F.col("topic").isin(parse_topic_names(topic_list)))


def fail_on_null_values(messages: DataFrame) -> DataFrame:
    """Raise an error identifying the record when a tombstone (null value) is read, instead of skipping it."""
    record_id = F.concat_ws("/", *RECORD_KEY)
    null_error = F.raise_error(F.concat(F.lit("null value in record "), record_id))
    return messages.withColumn("msg_value", F.coalesce("msg_value", null_error))


def decode_records(messages: DataFrame) -> DataFrame:
    """Decode keys and values to text, flagging those that contain malformed bytes."""
    key, value = F.col("msg_key"), F.col("msg_value")
    return messages.select(
        *RECORD_KEY,
        decode_text(key).alias("key_text"),
        decode_text(value).alias("line"),
        is_malformed(key).alias("key_malformed"),
        is_malformed(value).alias("value_malformed"),
    )


def lines(messages: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Select `keep_cols` and the decoded message value as `line`."""
    return messages.select(*keep_cols, decode_text(F.col("msg_value")).alias("line"))


def words(
    messages: DataFrame, *keep_cols: Column | str, split: Splitter = split_words
) -> DataFrame:
    """Explode messages into one row per `word` occurrence, retaining `keep_cols`."""
    return (
        lines(messages, *keep_cols)
        .withColumn("word", F.explode(split(F.col("line"))))
        .drop("line")
    )


def explode_words_with_position(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per word occurrence, with its record key and zero-based position."""
    exploded = F.posexplode(split_words(F.col("line"))).alias("pos", "word")
    return lines(messages, *RECORD_KEY).select(*RECORD_KEY, exploded)


def explode_occurrences_and_distinct_words(
    messages: DataFrame, *keep_cols: str
) -> DataFrame:
    """Explode each message into one row per word occurrence plus one row per distinct word.

    `is_occurrence` distinguishes the two, so one aggregation can compute both term and document
    frequency without a message ID.
    """
    tokenized = lines(messages, *keep_cols).select(
        *keep_cols, split_words(F.col("line")).alias("words")
    )
    exploded = F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
        "pos", "word"
    )
    return tokenized.select(
        *keep_cols, F.array_size("words").alias("n_words"), exploded
    ).select(
        *keep_cols, "word", (F.col("pos") < F.col("n_words")).alias("is_occurrence")
    )


def count_words(
    messages: DataFrame, *group_cols: Column | str, split: Splitter = split_words
) -> DataFrame:
    """Count the occurrences of each word as `n`, grouped by `group_cols`.

    Map-side aggregation runs before the single shuffle, so a frequent word costs no more to shuffle
    than a rare one.
    """
    occurrences = words(messages, *group_cols, split=split)
    return occurrences.groupBy(*occurrences.columns).agg(F.count("*").alias("n"))


def batch_counts(messages: DataFrame, interval_ms: int = BATCH_MS) -> DataFrame:
    """Return non-cumulative word counts per batch, across all topics, as `(batch_time_ms, word, n)`."""
    return count_words(messages, batch_time(interval_ms=interval_ms))


def count_text_words(documents: DataFrame) -> DataFrame:
    """Return `(word, n)` counts for newline-delimited `text`, tokenizing each line like a message."""
    text_lines = documents.select(F.explode(split_lines(F.col("text"))).alias("line"))
    occurrences = text_lines.select(F.explode(split_words(F.col("line"))).alias("word"))
    return occurrences.groupBy("word").agg(F.count("*").alias("n"))


def count_terms(
    messages: DataFrame, stop_words: DataFrame, group_col: Column
) -> DataFrame:
    """Count each `term` per `group_col`, ignoring case, punctuation, whitespace differences and stop words."""
    counts = count_words(messages, group_col, split=reading_terms)
    filtered_counts = counts.join(
        stop_words.select(F.lower("word").alias("word")), "word", "left_anti"
    )
    return filtered_counts.select(*counts.columns).withColumnRenamed("word", "term")
