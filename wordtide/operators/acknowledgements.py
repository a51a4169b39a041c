"""Measure the delay between each record's arrival and the first commit covering it, per subscribed consumer group."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE_MS, round_down, round_up
from wordtide.operators.consumers import POSITION_KEY
from wordtide.sources.tables import PARTITION_KEY

ACK_TIMEOUT_MS = 5 * MINUTE_MS
RECORDS_PER_TILE = 2**16


def compute_commit_delays(
    arrivals: DataFrame,
    commits: DataFrame,
    subscriptions: DataFrame,
    timeout_ms: int = ACK_TIMEOUT_MS,
) -> DataFrame:
    """Return the record count, the count acknowledged within the timeout, and their delays, per group, topic and minute.

    `arrivals` has the record key and `time_ms`; `commits` has the position key, `next_offset` and
    `time_ms`. A time-range join would pair each record with every commit in the following minutes.
    Instead, records are bucketed into tiles of one minute and a bounded offset range. Each tile is joined
    to its candidate commits, at most one per millisecond, and processed in one vectorized search.
    """
    time = F.col("time_ms")
    minute = round_down(time, MINUTE_MS) + MINUTE_MS
    tiles = (
        arrivals.distinct()
        .groupBy(
            *PARTITION_KEY,
            minute.alias("minute_end_ms"),
            round_down(F.col("msg_offset"), RECORDS_PER_TILE)
        )
        .agg(F.collect_list(F.struct("msg_offset", "time_ms")).alias("records"))
    )
    covered_minutes = F.sequence(
        round_up(time - timeout_ms + 1, MINUTE_MS), minute, F.lit(MINUTE_MS)
    )
    candidate_commits = (
        commits.where(F.col("next_offset").isNotNull())
        .groupBy(*POSITION_KEY, "time_ms")
        .agg(F.max("next_offset").alias("next_offset"))
        .withColumn("minute_end_ms", F.explode(covered_minutes))
        .groupBy(*POSITION_KEY, "minute_end_ms")
        .agg(
            F.sort_array(F.collect_list(F.struct("time_ms", "next_offset"))).alias(
                "commits"
            )
        )
    )
    array_cols = (
        "records.msg_offset",
        "records.time_ms",
        "commits.next_offset",
        "commits.time_ms",
    )
    return (
        tiles.join(subscriptions, "topic")
        .join(candidate_commits, [*POSITION_KEY, "minute_end_ms"], "left")
        .withColumn("found", _make_tile_search(timeout_ms)(*array_cols))
        .groupBy("group_name", "topic", "minute_end_ms")
        .agg(
            F.sum(F.array_size("records")).alias("n_records"),
            F.sum("found.n").alias("n_acknowledged"),
            F.try_divide(F.sum("found.total"), F.sum("found.n")).alias("mean_delay_ms"),
            F.max(F.when(F.col("found.n") > 0, F.col("found.longest"))).alias(
                "max_delay_ms"
            ),
        )
    )


def _make_tile_search(timeout_ms: int) -> Callable[..., Column]:
    """Build a pandas UDF that computes a tile's delay statistics. Self-contained, so executors don't need this package."""

    def search_tile(
        offsets: np.ndarray,
        arrivals: np.ndarray,
        positions: np.ndarray | None,
        commit_times: np.ndarray | None,
    ):
        if positions is None:
            return 0, 0, 0
        # Sparse table: range_max[k][i] is the maximum position among the 2^k commits starting at i. Positions
        # are not monotonic, so the search skips ahead using these maxima; the sentinel terminates every search.
        sentinel = np.iinfo(np.int64).max
        range_max = [np.append(positions, sentinel)]
        for level in range(len(positions).bit_length() - 1):
            shifted = np.append(
                range_max[level][1 << level :], np.full(1 << level, sentinel)
            )
            range_max.append(np.maximum(range_max[level], shifted))
        commit_idx = np.searchsorted(commit_times, arrivals)
        for level in reversed(range(len(range_max))):
            commit_idx += (range_max[level][commit_idx] <= offsets) * (1 << level)
        found = commit_idx < len(commit_times)
        delays = commit_times[commit_idx[found]] - arrivals[found]
        delays = delays[delays <= timeout_ms]
        return len(delays), delays.sum(), delays.max(initial=0)

    @F.pandas_udf("n long, total long, longest long")
    def search_tiles(
        offsets: pd.Series,
        arrivals: pd.Series,
        positions: pd.Series,
        commit_times: pd.Series,
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(search_tile, offsets, arrivals, positions, commit_times),
            columns=["n", "total", "longest"],
        )

    return search_tiles
