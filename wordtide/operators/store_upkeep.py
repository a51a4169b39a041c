"""Batch maintenance of stored tables: upserting recomputed counts, compacting files and downsampling old batches."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import BATCH_MS, HOUR_MS, MINUTE_MS, round_down, round_up
from wordtide.operators.cells import current_cells, encode_cells, next_write_time
from wordtide.store.cell_store import CellStore
from wordtide.store.filesystem import RemovePathsFn
from wordtide.store.period_log import Span
from wordtide.store.period_table import HourPartitionedTable

BACKFILL = "backfill"
TIERED_COUNTS_SCHEMA = (
    "resolution_ms bigint, period_end_ms bigint, word string, n bigint"
)


def merge_counts(
    store: CellStore,
    counts: DataFrame,
    span: Span | None = None,
    *,
    in_bulk: bool = False
) -> None:
    """Upsert batch counts into the store, leaving all other cells unchanged.

    Each write is timestamped after the one it supersedes, even if that timestamp is in the future.
    Unchanged cells are skipped, so reruns are idempotent. Pass the `span` of the counts to read only
    that range of the store. If `in_bulk` is set, cells are bulk-loaded into the base instead of the log.
    """
    existing = store.cells_by_word(span).withColumnsRenamed(
        {"cell_value": "old_value", "written_at": "old_at"}
    )
    joined = encode_cells(counts.join(existing, ["batch_time_ms", "word"], "left"))
    changed = joined.filter(~F.col("cell_value").eqNullSafe(F.col("old_value")))
    upserts = changed.select(
        *store.key, "cell_value", next_write_time(F.col("old_at")).alias("written_at")
    )
    if in_bulk:
        store.load(store.with_ids(upserts, BACKFILL), BACKFILL)
    else:
        store.write(upserts, BACKFILL, span=span)


def compact(
    store: CellStore,
    remove_paths: RemovePathsFn,
    span: Span | None = None,
    corrected: DataFrame | None = None,
) -> None:
    """Compact the log, or its periods overlapping `span`, into a few large files, dropping superseded writes.

    See `CellStore.rewrite`. Obsolete files, including those left by earlier runs, are passed to `remove_paths`,
    so a rerun completes an interrupted compaction. Reads skip obsolete files even if they are never removed.
    """
    store.rewrite(span, corrected=corrected)
    for files in store.replaced_files():
        remove_paths(files)


def upsert_in_increments(
    store: CellStore, writes: DataFrame, n_increments: int
) -> None:
    """Replay a write log into a new store: bulk-load the first increment and append the rest to the log."""
    for index, increment in enumerate(split_into_increments(writes, n_increments)):
        if index:
            store.put(increment)
        else:
            store.load(current_cells(increment))


def partition_by_write_minute(writes: DataFrame) -> DataFrame:
    """Repartition writes into one partition per minute of `written_at`, matching a running job's file layout."""
    minutes = Span.touched(writes, F.unix_millis("written_at"), MINUTE_MS)
    if minutes is None:
        return writes
    partition_ids = pa.table(
        {
            "minute": sorted(minutes.marks),
            "number": pa.array(range(len(minutes.marks)), pa.int32()),
        }
    )
    with_minute = writes.withColumn(
        "minute", round_down(F.unix_millis("written_at"), MINUTE_MS)
    )
    with_partition_id = with_minute.join(
        writes.sparkSession.createDataFrame(partition_ids), "minute"
    )
    return with_partition_id.repartitionById(len(partition_ids), "number").select(
        *writes.columns
    )


def split_into_increments(writes: DataFrame, n_increments: int) -> list[DataFrame]:
    """Split a write log into consecutive `write_id` ranges that cover every write.

    Range filters can be pushed down to Parquet statistics, so if the log was written in order,
    each increment scans only its own range.
    """
    id_range = Span.of(writes, "write_id")
    if id_range is None:
        return []
    step = (id_range.last - id_range.first) // n_increments + 1
    starts = range(id_range.first, id_range.last + 1, step)
    return [
        writes.filter(
            F.col("write_id").between(start, min(start + step - 1, id_range.last))
        )
        for start in starts
    ]


def to_tiered_counts(counts: DataFrame) -> DataFrame:
    """Convert batch counts to the tiered schema, which also supports coarser resolutions."""
    period_end = F.col("batch_time_ms").alias("period_end_ms")
    return counts.select(
        F.lit(BATCH_MS).alias("resolution_ms"), period_end, "word", "n"
    )


def downsample(table: HourPartitionedTable, retention_ms: int = HOUR_MS) -> None:
    """Roll up batches more than `retention_ms` older than the latest batch into one row per minute and word.

    Only the hourly partitions that still contain such batches are rewritten, all in a single operation.
    Re-aggregating minute rows leaves them unchanged, so reruns are idempotent.
    """
    period_end = F.col("period_end_ms")
    batch_span = Span.of(
        table.read().filter(F.col("resolution_ms") == BATCH_MS), period_end
    )
    if batch_span is None:
        return
    cutoff_ms = (batch_span.last - retention_ms) // MINUTE_MS * MINUTE_MS
    if batch_span.first > cutoff_ms:
        return
    rows = table.read(batch_span.first, cutoff_ms)
    minute_counts = (
        rows.filter(period_end <= cutoff_ms)
        .groupBy(round_up(period_end, MINUTE_MS).alias("period_end_ms"), "word")
        .agg(F.sum("n").alias("n"), F.lit(MINUTE_MS).alias("resolution_ms"))
    )
    table.replace(minute_counts.unionByName(rows.filter(period_end > cutoff_ms)))
