"""Streaming jobs that track activity intervals: sender sessions, new or returning words, and watched-word alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE_MS, arrival_minute, batch_time, round_down
from wordtide.functions.text import nonempty_words, word_total
from wordtide.operators.log import arrival_ms
from wordtide.operators.words import count_words, lines, words
from wordtide.store.keyed_table import KeyedTable
from wordtide.store.stretch_table import IntervalTable
from wordtide.store.workspace import cached
from wordtide.streaming.job import StreamJob


class SenderSessionsJob(StreamJob):
    """Counts messages and words per sender session. A gap longer than `gap_ms` starts a new session.

    A time bucket of length `gap_ms` cannot contain a session boundary, so a sender's rows are pre-aggregated
    per bucket before the shuffle. This avoids skew even when one sender produces a third of the traffic.
    """

    def __init__(self, messages: DataFrame, folder: str, gap_ms: int = 30_000):
        keyed_lines = lines(
            messages.filter(F.col("msg_key").isNotNull()), "msg_key", arrival_ms()
        )
        super().__init__(
            keyed_lines.select(
                "msg_key", "arrival_ms", word_total(F.col("line")).alias("n_words")
            ),
            folder,
        )
        self.gap_ms = gap_ms
        aggregations = [F.sum(name).alias(name) for name in ("n_messages", "n_words")]
        self.sessions = IntervalTable(
            self.spark,
            f"{folder}/sessions",
            "msg_key binary",
            "n_messages bigint, n_words bigint",
            gap_ms,
            aggregations,
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        buckets = df.groupBy(
            "msg_key", round_down(F.col("arrival_ms"), self.gap_ms).alias("slot")
        ).agg(
            F.min("arrival_ms").alias("first_ms"),
            F.max("arrival_ms").alias("last_ms"),
            F.count("*").alias("n_messages"),
            F.sum("n_words").alias("n_words"),
        )
        self.sessions.extend(buckets.drop("slot"), trigger_id)

    def result(self) -> DataFrame:
        return self.sessions.read().select(
            F.hex("msg_key").alias("key_hex"),
            F.col("first_ms").alias("start_ms"),
            F.col("last_ms").alias("end_ms"),
            "n_messages",
            "n_words",
        )


class NewWordsJob(StreamJob):
    """Reports a word when it first appears in a topic or returns after more than `silence_ms`.

    Stores each interval in which a word was active, with the count from the interval's first batch. Late
    rows can move an interval's start or merge two intervals, which retracts the report for the second.
    """

    def __init__(
        self, messages: DataFrame, folder: str, silence_ms: int = 30 * MINUTE_MS
    ):
        super().__init__(messages.select("topic", batch_time(), "msg_value"), folder)
        first_batch_count = F.sum(
            F.when(F.col("first_ms") == F.col("stretch_start"), F.col("n"))
        ).alias("n")
        self.spells = IntervalTable(
            self.spark,
            f"{folder}/spells",
            "topic string, word string",
            "n bigint",
            silence_ms,
            [first_batch_count],
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        time_col = F.col("batch_time_ms")
        counts = count_words(df, "topic", time_col, split=nonempty_words)
        intervals = counts.select(
            "topic", "word", time_col.alias("first_ms"), time_col.alias("last_ms"), "n"
        )
        self.spells.extend(intervals, trigger_id)

    def result(self) -> DataFrame:
        last_seen = F.lag("last_ms").over(
            Window.partitionBy("topic", "word").orderBy("first_ms")
        )
        return self.spells.read().select(
            "topic",
            "word",
            F.col("first_ms").alias("batch_time_ms"),
            last_seen.alias("previous_batch_ms"),
            "n",
        )


class WatchAlertsJob(StreamJob):
    """Maintains one alert per run of consecutive minutes in which a rule's word reaches its threshold.

    Per-minute counts only increase, so a minute that reaches the threshold never falls below it. Each
    trigger adds only the previously unreported delta to an alert's total.
    """

    def __init__(self, messages: DataFrame, rules: DataFrame, folder: str):
        super().__init__(
            messages.select("topic", arrival_minute(), "msg_value"), folder
        )
        valid_rules = rules.filter(
            F.col("word").isNotNull() & F.col("min_count").isNotNull()
        )
        self.rules = valid_rules.withColumnRenamed("topic", "watched_topic")
        self.minutes = KeyedTable(
            self.spark,
            f"{folder}/minutes",
            "rule_id bigint, minute_end_ms bigint",
            "n bigint",
            "minute_end_ms",
        )
        aggregations = [F.sum("total").alias("total"), F.max("peak").alias("peak")]
        self.alerts = IntervalTable(
            self.spark,
            f"{folder}/alerts",
            "rule_id bigint",
            "total bigint, peak bigint",
            MINUTE_MS,
            aggregations,
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        word_matches = words(df, "topic", "minute_end_ms").join(self.rules, "word")
        topic_matches = word_matches.filter(
            F.col("watched_topic").isNull() | (F.col("watched_topic") == F.col("topic"))
        )
        with cached(
            topic_matches.groupBy("rule_id", "min_count", "minute_end_ms").count()
        ) as new_counts:
            previous_count = F.coalesce("stored.n", F.lit(0))
            counts = self.minutes.with_stored(new_counts, trigger_id).withColumn(
                "n", F.col("count") + previous_count
            )
            reported_count = F.when(
                previous_count >= F.col("min_count"), previous_count
            ).otherwise(0)
            alert_intervals = counts.filter(F.col("n") >= F.col("min_count")).select(
                "rule_id",
                F.col("minute_end_ms").alias("first_ms"),
                F.col("minute_end_ms").alias("last_ms"),
                (F.col("n") - reported_count).alias("total"),
                F.col("n").alias("peak"),
            )
            self.alerts.extend(alert_intervals, trigger_id)
            self.minutes.upsert(counts, trigger_id)

    def result(self) -> DataFrame:
        return self.alerts.read().withColumnsRenamed(
            {"first_ms": "first_minute_ms", "last_ms": "last_minute_ms"}
        )
