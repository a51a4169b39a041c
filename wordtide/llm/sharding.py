"""Split a corpus into shards balanced by bytes, tokens and rows, using vector bin packing.

Identical texts form a group and go to the same shard. Groups are assigned largest first, each to the shard
whose residual capacity has the highest dot product with its demand (Panigrahy et al., 2011). The few large
groups are packed first. The rest are hash-partitioned into lanes that are packed in parallel, each into
its share of the remaining capacity. Assigning a group takes time linear in the number of shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.corpus import (
    row_key,
    join_source_rows,
    settle,
    text_bytes,
    word_count,
)
from wordtide.llm.prefix_sums import with_prefix_sums

N_SHARDS = 40
# Size of a record excluding its text.
ROW_OVERHEAD_BYTES = 16
# Imbalance weight per dimension. Bytes have the highest weight because they determine a shard's read time.
BALANCE_WEIGHTS = {"size": 64.0, "n_tokens": 8.0, "n_rows": 1.0}
# Large groups fill at least this fraction of a shard, so there are at most 3 * n_shards / LARGE_GROUP_FRACTION.
LARGE_GROUP_FRACTION = 1 / 16
GROUPS_PER_LANE = 1 << 15


def plan_shards(
    docs: DataFrame,
    n_shards: int = N_SHARDS,
    tokens: Column | None = None,
    lane_groups: int = GROUPS_PER_LANE,
    split_oversized: bool = True,
) -> DataFrame:
    """Return each row's `doc_id`, `size` in bytes, `n_tokens`, `text_crc32`, `shard`, `slot`, `is_split` and `row_key`.

    `tokens` is a row's token count and defaults to its word count. Slots are contiguous, zero-based positions
    within a shard, in deterministic pseudorandom order. Groups are never split because of row or token counts.
    A group that exceeds a shard's byte capacity is split to keep shards balanced: its rows are assigned
    individually and marked `is_split`, unless `split_oversized` is False.

    Null text is treated as empty. A single text is never split, even if it exceeds a shard. Duplicate rows
    and rows with a null id each get a slot, and ties go to the lower shard index. Other columns are ignored,
    and empty input produces an empty plan.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    row_metrics = docs.select(
        row_key(docs),
        "doc_id",
        (F.octet_length(text_bytes()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.coalesce(word_count() if tokens is None else tokens, F.lit(0))
        .cast("long")
        .alias("n_tokens"),
        F.lit(1).alias("n_rows"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.xxhash64(text_bytes()).alias("group"),
    )
    rows = settle(row_metrics, "measures")
    totals = np.array(
        [total or 0 for total in rows.agg(*_sum_load_metrics()).first()], float
    )
    capacity = np.maximum(totals, 1) / n_shards
    load = F.greatest(
        *[
            F.col(name) / limit
            for name, limit in zip(BALANCE_WEIGHTS, capacity.tolist(), strict=True)
        ]
    )

    # Fewer than n_shards groups can exceed a shard's capacity, so they are safe to broadcast.
    must_split = (
        F.lit(split_oversized)
        & (F.col("size") > float(capacity[0]))
        & (F.col("n_rows") > 1)
    )
    oversized = (
        rows.groupBy("group")
        .agg(*_sum_load_metrics())
        .filter(must_split)
        .select("group", F.xxhash64("group").alias("salt"))
    )
    salted_group = F.when(F.col("salt").isNull(), F.col("group")).otherwise(
        F.xxhash64("salt", "row_key")
    )
    rows = rows.join(
        F.broadcast(settle(oversized, "oversized")), "group", "left"
    ).withColumn("group", salted_group)
    groups = settle(rows.groupBy("group").agg(*_sum_load_metrics()), "groups")

    free_capacity = np.ones((n_shards, len(BALANCE_WEIGHTS)))
    large_groups = settle(
        _pack_lanes(
            groups.filter(load >= LARGE_GROUP_FRACTION),
            1,
            capacity,
            free_capacity,
            None,
        ),
        "large_groups",
    )
    for shard_id, *usage in (
        large_groups.groupBy("shard").agg(*_sum_load_metrics()).collect()
    ):
        free_capacity[shard_id] -= np.array(usage) / capacity
    n_lanes = max(math.ceil(totals[-1] / lane_groups), 1)
    small_group_demand = free_capacity.sum(axis=0)
    # A shard that one group has overfilled with rows or tokens must still receive its share of bytes.
    free_capacity[:, 1:] = np.maximum(free_capacity[:, 1:], 0)
    small_groups = _pack_lanes(
        groups.filter(load < LARGE_GROUP_FRACTION),
        n_lanes,
        capacity,
        free_capacity,
        small_group_demand,
    )

    assigned = rows.join(
        large_groups.union(small_groups).select("group", "shard"), "group"
    ).withColumn("draw", F.xxhash64("row_key"))
    ranked = with_prefix_sums(
        settle(assigned, "placed"), ["shard"], ["draw", "row_key"], rank=F.lit(1)
    )
    slot = (F.col("rank") - 1).alias("slot")
    is_split = F.col("salt").isNotNull().alias("is_split")
    return ranked.select(
        "doc_id", "size", "n_tokens", "text_crc32", "shard", slot, is_split, "row_key"
    )


def shard(
    docs: DataFrame, n_shards: int = N_SHARDS, tokens: Column | None = None
) -> DataFrame:
    """Add `shard` and `slot` from `plan_shards` to `docs`, replacing any existing columns with those names."""
    assigned = join_source_rows(
        plan_shards(docs, n_shards, tokens).select("row_key", "shard", "slot"), docs
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory partitioned by `shard`, with a sorted range of slots in each file."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def place(demands: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each demand to a shard, in input order. Both arguments are in fractions of a shard's capacity."""
    residual = free_capacity.copy()
    shards = np.empty(len(demands), np.int32)
    for i, (demand, weighted_demand) in enumerate(
        zip(demands, demands * list(BALANCE_WEIGHTS.values()), strict=True)
    ):
        shards[i] = best_shard = (residual @ weighted_demand).argmax()
        residual[best_shard] -= demand
    return shards


def _pack_lanes(
    groups: DataFrame,
    n_lanes: int,
    capacity: np.ndarray,
    free_capacity: np.ndarray,
    total_demand: np.ndarray | None,
) -> DataFrame:
    """Add `shard`. Each lane gets `free_capacity` in proportion to its share of `total_demand`, or all of it if None."""

    def pack_lane(lane: pa.Table) -> pa.Table:
        demands = (
            np.column_stack([lane[name].to_numpy() for name in BALANCE_WEIGHTS])
            / capacity
        )
        order = np.lexsort(
            (lane["group"].to_numpy(), -demands @ list(BALANCE_WEIGHTS.values()))
        )
        demands = demands[order]
        lane_fraction = (
            1
            if total_demand is None
            else demands.sum(axis=0) / np.maximum(total_demand, 1e-12)
        )
        return (
            lane.drop_columns("lane")
            .take(order)
            .append_column(
                "shard", pa.array(place(demands, free_capacity * lane_fraction))
            )
        )

    lanes = groups.withColumn("lane", F.pmod("group", F.lit(n_lanes))).groupBy("lane")
    return lanes.applyInArrow(
        pack_lane, "group long, size long, n_tokens long, n_rows long, shard int"
    )


def _sum_load_metrics() -> list[Column]:
    return [F.sum(name).alias(name) for name in BALANCE_WEIGHTS]
