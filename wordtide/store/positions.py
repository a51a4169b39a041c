"""Committed consumer group offsets, stored as a table of `offset_commits` rows."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.consumers import POSITION_KEY, get_latest_positions
from wordtide.sources.tables import OFFSET_COMMITS
from wordtide.store.period_log import TimePartitionedLog


class OffsetTable:
    """An append-only log of offset commits. A group's position in a partition is its latest commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = TimePartitionedLog(spark, path, OFFSET_COMMITS.schema, None)
        self._last_ms: int | None = None

    def load(self, commits: DataFrame) -> None:
        """Import offset commits from an external source."""
        self.log.append(commits)
        self._last_ms = None

    def read(self, group_name: str) -> DataFrame:
        """Return `topic`, `partition_id` and `position` for each partition where the group has a committed offset."""
        latest_positions = get_latest_positions(
            self.log.read().filter(F.col("group_name") == group_name)
        )
        return latest_positions.filter(F.col("position").isNotNull()).drop("group_name")

    def commit(self, group_name: str, positions: DataFrame) -> None:
        """Commit positions in the schema of `read`, timestamped after all prior commits regardless of clock skew."""
        if self._last_ms is None:
            self._last_ms = (
                self.log.read().agg(F.max(F.unix_millis("committed_at"))).first()[0]
                or 0
            )
        self._last_ms = max(time.time_ns() // 1_000_000, self._last_ms + 1)
        commits = positions.withColumnRenamed("position", "next_offset").withColumns(
            {
                "group_name": F.lit(group_name),
                "committed_at": F.timestamp_millis(F.lit(self._last_ms)),
            }
        )
        self.log.append(
            commits.withColumn("commit_id", F.xxhash64(*POSITION_KEY, "committed_at"))
        )
