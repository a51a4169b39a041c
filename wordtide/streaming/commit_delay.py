"""Join the message stream with the offset commit stream to measure commit delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE_MS, round_down
from wordtide.operators.acknowledgements import ACK_TIMEOUT_MS, compute_commit_delays
from wordtide.operators.consumers import POSITION_KEY, parse_subscriptions
from wordtide.sources.tables import RECORD_KEY
from wordtide.store.keyed_table import KeyedTable
from wordtide.store.period_log import TimePartitionedLog, Span
from wordtide.store.workspace import cached
from wordtide.streaming.job import StreamJob


class CommitDelayJob(StreamJob):
    """Tracks the delay from record arrival to offset commit per group, topic and minute.

    Either stream may run ahead of the other by any amount. Each trigger appends its arrivals and
    commits to time-partitioned logs, where duplicates are harmless, and recomputes only the affected
    (topic, minute) pairs, so one late record recomputes one minute of one topic.
    """

    def __init__(
        self, messages: DataFrame, commits: DataFrame, groups: DataFrame, folder: str
    ):
        arrivals = messages.select(
            *RECORD_KEY, F.unix_millis("arrival_time").alias("time_ms")
        )
        positions = commits.select(
            *POSITION_KEY, "next_offset", F.unix_millis("committed_at").alias("time_ms")
        )
        super().__init__(
            arrivals.unionByName(positions, allowMissingColumns=True), folder
        )
        self.subscribed = parse_subscriptions(groups)
        common_schema = "topic string, partition_id bigint, time_ms bigint"
        self.arrivals = TimePartitionedLog(
            self.spark,
            f"{folder}/arrivals",
            f"{common_schema}, msg_offset bigint",
            "time_ms",
        )
        self.commits = TimePartitionedLog(
            self.spark,
            f"{folder}/commits",
            f"{common_schema}, group_name string, next_offset bigint",
            "time_ms",
        )
        self.delays = KeyedTable(
            self.spark,
            f"{folder}/delays",
            "group_name string, topic string, minute_end_ms bigint",
            "n_records bigint, n_acknowledged bigint, mean_delay_ms double, max_delay_ms bigint",
            "minute_end_ms",
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        is_commit = F.col("group_name").isNotNull()
        time_col = F.col("time_ms")
        minute = round_down(time_col, MINUTE_MS).alias("minute_ms")
        lookbacks = df.select(
            "topic",
            minute,
            F.when(is_commit, ACK_TIMEOUT_MS).otherwise(0).alias("back_ms"),
        ).distinct()
        affected_minutes = lookbacks.select(
            "topic", _explode_minutes(-F.col("back_ms"), F.lit(0))
        ).distinct()
        with cached(df), cached(affected_minutes):
            affected_span = Span.touched(affected_minutes, "minute_ms", MINUTE_MS)
            if affected_span is None:
                return
            self.arrivals.append(df.filter(~is_commit))
            self.commits.append(df.filter(is_commit))

            arrival_span = Span(
                affected_span.first,
                affected_span.last + MINUTE_MS - 1,
                affected_span.marks,
            )
            commit_minutes = {
                mark + offset_ms
                for mark in affected_span.marks
                for offset_ms in range(0, ACK_TIMEOUT_MS + 1, MINUTE_MS)
            }
            arrivals = _filter_to_minutes(
                self.arrivals.read(arrival_span), affected_minutes
            )
            commits = self.commits.read(
                Span(
                    arrival_span.first,
                    arrival_span.last + ACK_TIMEOUT_MS,
                    commit_minutes,
                )
            )
            commits = _filter_to_minutes(
                commits,
                affected_minutes.select(
                    "topic", _explode_minutes(F.lit(0), F.lit(ACK_TIMEOUT_MS))
                ),
            )
            self.delays.upsert(
                compute_commit_delays(arrivals, commits, self.subscribed), trigger_id
            )

    def result(self) -> DataFrame:
        return self.delays.read()


def _explode_minutes(start_offset_ms: Column, end_offset_ms: Column) -> Column:
    """Explode to one row per minute between the given offsets from `minute_ms`, inclusive."""
    minute = F.col("minute_ms")
    return F.explode(
        F.sequence(minute + start_offset_ms, minute + end_offset_ms, F.lit(MINUTE_MS))
    ).alias("minute_ms")


def _filter_to_minutes(df: DataFrame, minutes: DataFrame) -> DataFrame:
    with_minute_df = df.withColumn("minute_ms", round_down(F.col("time_ms"), MINUTE_MS))
    return with_minute_df.join(minutes, ["topic", "minute_ms"], "left_semi").drop(
        "minute_ms"
    )
