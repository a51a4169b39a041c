"""Consumer group subscriptions, committed offsets and lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE_MS, round_down
from wordtide.functions.text import word_total
from wordtide.operators.log import arrival_ms, offset_block
from wordtide.operators.lookup import join_lookup_table
from wordtide.operators.ordered import compute_running_aggregates_at, with_previous_row
from wordtide.operators.words import lines
from wordtide.sources.tables import PARTITION_KEY, RECORD_KEY
from wordtide.store.workspace import materialize

POSITION_KEY = ("group_name", *PARTITION_KEY)


def parse_subscriptions(groups: DataFrame) -> DataFrame:
    """Return `(group_name, topic)` for each distinct non-empty name in a group's topic list, without normalizing it."""
    topics = F.array_distinct(F.array_remove(F.split("topic_list", ","), ""))
    return groups.select("group_name", F.explode(topics).alias("topic"))


def get_latest_positions(commits: DataFrame) -> DataFrame:
    """Return each group's latest `position` per partition; null if its latest commit removed the position."""
    position = F.max_by("next_offset", F.struct("committed_at", "commit_id"))
    return commits.groupBy(*POSITION_KEY).agg(position.alias("position"))


def compute_offset_ranges(
    messages: DataFrame, positions: DataFrame, started_ms: int, stopped_ms: int | None
) -> DataFrame:
    """Return the range a run reads per partition: `from_offset`, `until_offset` (exclusive) and row count `n_wanted`.

    A range starts at the committed position, defaulting to the end offset as of `started_ms`. It stops at the end
    offset as of `stopped_ms`, or the latest if that is None. A position beyond that offset is left unchanged.
    """

    def end_offset_as_of(time_ms: int | None) -> Column:
        has_arrived = (
            F.lit(True) if time_ms is None else F.unix_millis("arrival_time") < time_ms
        )
        return F.coalesce(F.max(F.when(has_arrived, F.col("msg_offset") + 1)), F.lit(0))

    end_offsets = end_offset_as_of(started_ms).alias("start"), end_offset_as_of(
        stopped_ms
    ).alias("stop")
    start = F.coalesce("position", "start")
    ranges = (
        messages.groupBy(*PARTITION_KEY)
        .agg(*end_offsets)
        .join(positions, list(PARTITION_KEY), "left")
    )
    ranges = ranges.select(
        *PARTITION_KEY,
        start.alias("from_offset"),
        F.greatest(start, "stop").alias("until_offset"),
    )
    in_range = (F.col("msg_offset") >= F.col("from_offset")) & (
        F.col("msg_offset") < F.col("until_offset")
    )
    joined = join_lookup_table(messages, materialize(ranges, "ranges"), PARTITION_KEY)
    return joined.groupBy(*ranges.columns).agg(F.count_if(in_range).alias("n_wanted"))


def compute_consumer_lag(
    messages: DataFrame, groups: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return each group's committed position, offset lag and unread record count per subscribed partition."""
    end_offsets = messages.groupBy(*PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )
    subscribed = end_offsets.join(parse_subscriptions(groups), "topic")
    positions = materialize(
        subscribed.join(get_latest_positions(commits), list(POSITION_KEY), "left"),
        "positions",
    )
    # Filter out consumed records before the deduplication shuffle.
    unread = (
        join_lookup_table(messages, positions, PARTITION_KEY)
        .filter(F.col("msg_offset") >= F.col("position"))
        .groupBy(*POSITION_KEY)
        .agg(
            F.count_distinct("msg_offset").alias("unread"),
            F.min(arrival_ms()).alias("oldest_unread_ms"),
        )
    )
    has_position = F.col("position").isNotNull()
    return positions.join(unread, list(POSITION_KEY), "left").select(
        *POSITION_KEY,
        "position",
        "end_offset",
        F.when(
            has_position, F.greatest(F.col("end_offset") - F.col("position"), F.lit(0))
        ).alias("offset_lag"),
        F.when(has_position, F.coalesce("unread", F.lit(0))).alias("unread_records"),
        "oldest_unread_ms",
    )


def compute_lag_history(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the consumer lag at each commit, in offsets and in milliseconds.

    Two running aggregates avoid joining every commit to every visible record: the maximum offset
    up to a given time, and the earliest arrival at or after a given offset. If that arrival is later
    than the commit, no visible record was unread.
    """
    log = messages.select(*RECORD_KEY, arrival_ms().alias("time_ms"))
    positions = commits.filter(F.col("next_offset").isNotNull()).select(
        "commit_id",
        *POSITION_KEY,
        F.col("next_offset").alias("msg_offset"),
        F.unix_millis("committed_at").alias("time_ms"),
    )
    minute = round_down(F.col("time_ms"), MINUTE_MS)
    end_offsets = compute_running_aggregates_at(
        log,
        positions,
        PARTITION_KEY,
        "time_ms",
        minute,
        end_offset=(F.max, F.col("msg_offset") + 1),
    )
    oldest_unread = compute_running_aggregates_at(
        log,
        positions,
        PARTITION_KEY,
        "msg_offset",
        offset_block(),
        descending=True,
        oldest_ms=(F.min, "time_ms"),
    )
    offset_lag = F.col("end_offset") - F.col("msg_offset")
    return (
        positions.join(end_offsets.filter("probed"), [*PARTITION_KEY, "time_ms"])
        .join(oldest_unread.filter("probed"), list(RECORD_KEY))
        .select(
            "commit_id",
            "group_name",
            "end_offset",
            F.when(offset_lag.isNotNull(), F.greatest(offset_lag, F.lit(0))).alias(
                "offset_lag"
            ),
            F.greatest(F.col("time_ms") - F.col("oldest_ms"), F.lit(0)).alias("lag_ms"),
        )
    )


def rewinds(commits: DataFrame) -> DataFrame:
    """Return the commits that moved a position backwards, from `until_offset` to `from_offset`."""
    with_previous = with_previous_row(
        commits.filter(F.col("next_offset").isNotNull()),
        POSITION_KEY,
        ["committed_at", "commit_id"],
        round_down(F.unix_millis("committed_at"), MINUTE_MS),
        "next_offset",
    )
    return with_previous.filter(
        F.col("next_offset") < F.col("previous.next_offset")
    ).select(
        "commit_id",
        *POSITION_KEY,
        F.col("next_offset").alias("from_offset"),
        F.col("previous.next_offset").alias("until_offset"),
    )


def count_reprocessed_words(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the records and words reprocessed because of each rewind.

    A range's total is the difference between the running totals at its endpoints, so the cost does not
    depend on the range's length or on how many rewinds overlap it.
    """
    rewind_commits = materialize(rewinds(commits), "rewinds")
    endpoints = rewind_commits.withColumns(
        {"sign": F.explode(F.array(F.lit(1), F.lit(-1)))}
    ).withColumn(
        "msg_offset",
        F.when(F.col("sign") == 1, F.col("from_offset")).otherwise(
            F.col("until_offset")
        ),
    )
    offset_bounds = rewind_commits.groupBy(*PARTITION_KEY).agg(
        F.min("from_offset").alias("low"), F.max("until_offset").alias("high")
    )
    messages_in_bounds = messages.join(
        materialize(offset_bounds, "reach"), list(PARTITION_KEY)
    ).filter(F.col("msg_offset").between(F.col("low"), F.col("high")))
    totals = compute_running_aggregates_at(
        lines(messages_in_bounds, *RECORD_KEY),
        endpoints,
        PARTITION_KEY,
        "msg_offset",
        offset_block(),
        descending=True,
        n_records=(F.sum, F.lit(1)),
        n_words=(F.sum, word_total(F.col("line"))),
    )
    differences = [
        F.sum(F.col("sign") * F.coalesce(name, F.lit(0))).alias(name)
        for name in ("n_records", "n_words")
    ]
    return (
        endpoints.join(totals.filter("probed"), list(RECORD_KEY))
        .groupBy("commit_id", "group_name", "from_offset", "until_offset")
        .agg(*differences)
    )
