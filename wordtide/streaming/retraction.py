"""Incremental counts over updatable values, where an update retracts the previous value's contribution.

Both jobs track the current value of each key. Each micro-batch finds the keys it actually updates and
applies the deltas to the counts.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wordtide.functions.clock import MINUTE_MS, round_up
from wordtide.operators.cells import get_latest_count_writes, write_order
from wordtide.operators.words import explode_occurrences_and_distinct_words
from wordtide.sources.tables import PARTITION_KEY
from wordtide.store.keyed_table import KeyedTable
from wordtide.store.workspace import cached
from wordtide.streaming.job import QUERY_DEFAULTS, StreamJob


class CompactedCountsJob(StreamJob):
    """Counts the words in the latest value of each key in the compacted topics.

    Values and totals are kept in Spark's state store, so a micro-batch looks up only its own keys and words.
    It upserts the changed totals into the counts table, which it reads only for periodic compaction.
    """

    output_mode = "update"
    # Spark's check guards against the second stateful operator dropping rows from the first as late.
    # That cannot happen without a watermark, so it is safe to disable.
    query_defaults = QUERY_DEFAULTS | {
        "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
    }

    def __init__(self, messages: DataFrame, topics: DataFrame, job_dir: str):
        compacted_topics = topics.where(F.col("cleanup_policy") == "compact")
        changelog = to_retraction_stream(
            messages.where(F.col("msg_key").isNotNull()).join(
                compacted_topics, "topic", "left_semi"
            )
        )
        sign = F.col("sign")
        is_occurrence = F.col("is_occurrence")
        totals = (
            explode_occurrences_and_distinct_words(changelog, "topic", "sign")
            .groupBy("topic", "word")
            .agg(
                F.sum(F.when(is_occurrence, sign).otherwise(0)).alias("n"),
                F.sum(F.when(~is_occurrence, sign).otherwise(0)).alias("n_keys"),
            )
        )
        super().__init__(totals, job_dir)
        self.counts = KeyedTable(
            self.spark,
            f"{job_dir}/counts",
            "topic string, word string",
            "n bigint, n_keys bigint",
        )

    def process(self, batch_df: DataFrame, trigger_id: int) -> None:
        self.counts.upsert(batch_df, trigger_id, delete_if=F.col("n") == 0)

    def result(self) -> DataFrame:
        return self.counts.read()


class StoreRollupJob(StreamJob):
    """Consumes the store's write log and maintains per-minute totals for each word."""

    def __init__(self, writes: DataFrame, job_dir: str):
        super().__init__(writes, job_dir)
        self.cells = KeyedTable(
            self.spark,
            f"{job_dir}/cells",
            "batch_time_ms bigint, word string",
            "written_at timestamp, write_id bigint, n bigint",
            "batch_time_ms",
        )
        self.rollup = KeyedTable(
            self.spark,
            f"{job_dir}/rollup",
            "minute_end_ms bigint, word string",
            "n bigint, n_batches bigint",
            "minute_end_ms",
        )

    def process(self, batch_df: DataFrame, trigger_id: int) -> None:
        is_newer = F.col("stored").isNull() | (
            write_order() > F.struct("stored.written_at", "stored.write_id")
        )
        with (
            cached(get_latest_count_writes(batch_df)) as latest_writes,
            cached(
                self.cells.with_stored(latest_writes, trigger_id).where(is_newer)
            ) as updates,
        ):
            minute_end = round_up(F.col("batch_time_ms"), MINUTE_MS).alias(
                "minute_end_ms"
            )
            changelog = updates.select(
                minute_end, "word", F.inline(_update_with_retraction("n"))
            ).where(F.col("n").isNotNull())
            deltas = changelog.groupBy("minute_end_ms", "word").agg(
                F.sum(F.col("sign") * F.col("n")).alias("n"),
                F.sum("sign").alias("n_batches"),
            )
            self.rollup.add(deltas, trigger_id)
            self.cells.upsert(updates, trigger_id)

    def result(self) -> DataFrame:
        return self.rollup.read()


def to_retraction_stream(messages: DataFrame) -> DataFrame:
    """Convert a keyed stream to a changelog: each new `msg_value` with `sign` 1 and the previous one with -1.

    Tasks deduplicate each pandas batch to the latest record per key before the shuffle, which limits skew from
    hot keys. A deleted key keeps its offset in state, so an older record cannot restore it.
    """
    key_cols = [*PARTITION_KEY, "msg_key"]

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.sort_values("msg_offset").drop_duplicates(key_cols, keep="last")

    def update_state(
        group_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        records = (
            record
            for batch in batches
            for record in zip(batch["msg_offset"], batch["msg_value"], strict=True)
        )
        offset, value = max(records, key=lambda record: record[0])
        if not state.exists or offset > state.get[0]:
            previous_value = state.get[1] if state.exists else None
            state.update((offset, value))
            yield pd.DataFrame(
                {
                    "topic": group_key[0],
                    "sign": [1, -1],
                    "msg_value": [value, previous_value],
                }
            )

    records = messages.select(*key_cols, "msg_offset", "msg_value")
    return (
        records.mapInPandas(deduplicate_batches, records.schema)
        .groupBy(*key_cols)
        .applyInPandasWithState(
            update_state,
            outputStructType="topic string, sign int, msg_value binary",
            stateStructType="msg_offset bigint, msg_value binary",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )


def _update_with_retraction(value_col: str) -> Column:
    """Build an array of the new value with `sign` 1 and a retraction of the stored value with `sign` -1."""
    return F.array(
        F.struct(F.lit(1).alias("sign"), F.col(value_col)),
        F.struct(
            F.lit(-1).alias("sign"), F.col(f"stored.{value_col}").alias(value_col)
        ),
    )
