"""Word count jobs for consumer groups: all groups at once, or one resumed from its committed offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import BATCH_MS, batch_time
from wordtide.operators.consumers import (
    POSITION_KEY,
    get_latest_positions,
    parse_subscriptions,
)
from wordtide.operators.words import subscribe
from wordtide.sources.tables import PARTITION_KEY, RECORD_KEY
from wordtide.store.cell_store import CellStore
from wordtide.store.keyed_table import KeyedTable
from wordtide.store.workspace import cached, materialize
from wordtide.streaming.counting import CountJob


def create_multi_group_count_job(
    messages: DataFrame, groups: DataFrame, folder: str
) -> CountJob:
    """Create a job that reads the stream once and stores cells partitioned by consumer group."""
    store = CellStore.create(messages.sparkSession, folder, owner="group_name")
    return CountJob(
        messages.join(parse_subscriptions(groups), "topic"),
        store,
        folder,
        skip_nulls=True,
        show=None,
    )


class ResumedGroupJob(CountJob):
    """Counts words for a consumer group that stopped at `stopped_ms` and resumes at `restarted_ms`.

    Each partition resumes from the group's last commit before the stop. Partitions without a committed
    offset start with the records that arrive after the restart. The backlog forms the first batch. Offsets
    are written after the cells, so they never run ahead of the store.
    """

    message_columns = (*RECORD_KEY, "msg_value")

    def __init__(
        self,
        messages: DataFrame,
        groups: DataFrame,
        commits: DataFrame,
        store: CellStore,
        folder: str,
        *,
        group_name: str,
        stopped_ms: int,
        restarted_ms: int,
    ):
        in_group = F.col("group_name") == group_name
        group_row = groups.filter(in_group).first()
        committed_offsets = get_latest_positions(
            commits.filter(in_group & (F.unix_millis("committed_at") < stopped_ms))
        )
        starting_offsets = materialize(committed_offsets.drop("group_name"), "starts")

        in_backlog = F.unix_millis("arrival_time") < restarted_ms
        unread_messages = (
            subscribe(messages, group_row and group_row.topic_list)
            .join(starting_offsets, list(PARTITION_KEY), "left")
            .filter(F.coalesce(F.col("msg_offset") >= F.col("position"), ~in_backlog))
        )
        batch_time_col = F.when(in_backlog, restarted_ms + BATCH_MS).otherwise(
            batch_time()
        )
        super().__init__(
            unread_messages,
            store,
            folder,
            clock=batch_time_col,
            skip_nulls=True,
            show=None,
        )
        self.group_name = group_name
        self.positions = KeyedTable(
            self.spark,
            f"{folder}/positions",
            "group_name string, topic string, partition_id bigint",
            "next_offset bigint",
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        offset_cols = {
            "group_name": F.lit(self.group_name),
            "next_offset": F.col("msg_offset") + 1,
        }
        # Spark cannot cache a micro-batch that comes directly from a sort-merge join, but it can cache a projection.
        with cached(df.withColumns(offset_cols)) as consumed_df:
            super().process(consumed_df, trigger_id)
            all_offsets = consumed_df.select(*POSITION_KEY, "next_offset").union(
                self.positions.read(before=trigger_id)
            )
            max_offsets = all_offsets.groupBy(*POSITION_KEY).agg(
                F.max("next_offset").alias("next_offset")
            )
            self.positions.upsert(max_offsets, trigger_id)
