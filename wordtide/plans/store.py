"""Jobs that query, audit and maintain the count store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import HOUR_MS
from wordtide.operators import cells, erasure, store_audit, store_ranges, store_upkeep
from wordtide.operators.words import batch_counts
from wordtide.sources.replay import replay
from wordtide.sources.tables import CELL_WRITES, MESSAGES, SCAN_REQUESTS
from wordtide.store.cell_store import CellStore
from wordtide.store.filesystem import Folder
from wordtide.store.period_table import HourPartitionedTable
from wordtide.store.workspace import (
    resolve_output_dir,
    write_clean_and_quarantine,
    write_if_absent,
    write_table,
)
from wordtide.streaming.archive import ArchiveJob

# Default start time for the change export: 2024-02-29 at 23:00 UTC.
LAST_EXPORT_MS = 1_709_247_600_000
# Default senders to erase: one that floods the log, and one user.
ERASED_SENDERS = "relay-main,user-5"
# Default start key for range scans: a prefix of the row keys for 2024-02-29 at 22:33 UTC.
SCAN_START_KEY = "1709246"
# Default words for the latest-count scan. Space-delimited, because a word cannot contain a space.
SCAN_WORDS = "the von"
N_INCREMENTS = 3


def cell_scan(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1,
    start_row: str = "",
    stop_row: str = "",
) -> DataFrame:
    """Read the first `limit` rows of the write log in key order, with all their cells decoded."""
    key_range = cells.KeyRange(start_row or None, stop_row or None)
    return cells.scan_files(CELL_WRITES.read(spark, data_dir), limit, key_range)


def store_range_scan(
    spark: SparkSession,
    data_dir: str,
    start_row: str = SCAN_START_KEY,
    stop_row: str = "",
    limit: int = 1_000,
    output: str | None = None,
) -> DataFrame:
    """Upsert the write log into a store and scan a page of rows from a start key, with partition pruning."""
    return _build_upserted_store(spark, data_dir, output).scan(
        limit, cells.KeyRange(start_row or None, stop_row or None)
    )


def store_tail_scan(
    spark: SparkSession, data_dir: str, limit: int = 30, output: str | None = None
) -> DataFrame:
    """Upsert the write log into a store and read its most recent rows with a reverse key scan."""
    return _build_upserted_store(spark, data_dir, output).scan(limit, reverse=True)


def store_word_scan(
    spark: SparkSession,
    data_dir: str,
    words: str = SCAN_WORDS,
    limit: int = 100,
    output: str | None = None,
) -> DataFrame:
    """Upsert the write log into a store and read the latest counts of `words`, scanning back only as far as needed."""
    return _build_upserted_store(spark, data_dir, output).scan(
        limit, reverse=True, words=words.split(" ")
    )


def wide_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each batch's stored counts into one sparse row with an entry per word."""
    return cells.to_wide_rows(
        cells.counts_from_writes(CELL_WRITES.read(spark, data_dir))
    )


def cell_upsert(
    spark: SparkSession,
    data_dir: str,
    increments: int = N_INCREMENTS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally upsert the write log into a store, with last-write-wins semantics per cell."""
    current_cells_df = _build_upserted_store(
        spark, data_dir, output, increments
    ).cells()
    return current_cells_df.select(
        *cells.hex_cell_columns(),
        "write_id",
        F.unix_millis("written_at").alias("written_at_ms"),
    )


def store_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a store as per-minute files, as a live job would, and compact them into fewer files.

    Rerunning on the same output resumes the job, but prints any replaced files instead of deleting them.
    """
    root = Folder(spark, resolve_output_dir(spark, output, "store"))
    remove_paths = root.own_if_new()
    file_count_marker = root / "files_before.txt"
    store = CellStore.create(spark, root.path)
    if not file_count_marker.exists():
        store.put(
            store_upkeep.partition_by_write_minute(CELL_WRITES.read(spark, data_dir)),
            as_divided=True,
        )
        file_count_marker.publish_text(str(len(store.files())))
    store_upkeep.compact(store, remove_paths)
    return store.writes().select(
        *cells.hex_cell_columns(),
        "write_id",
        F.unix_millis("written_at").alias("written_at_ms"),
        F.lit(file_count_marker.read_text()).cast("long").alias("files_before"),
        F.lit(len(store.files())).cast("long").alias("files_after"),
    )


def sender_erasure(
    spark: SparkSession,
    data_dir: str,
    senders: str = ERASED_SENDERS,
    output: str | None = None,
) -> DataFrame:
    """Build an archive and a store, erase the comma-separated senders from both, and return old and new counts.

    Rerunning on the same output resumes the job, but prints any replaced files instead of deleting them.
    The old counts are persisted in `counts_before`, so that table still contains the erased senders' words.
    """
    root = Folder(spark, resolve_output_dir(spark, output, "erasure"))
    remove_paths = root.own_if_new()
    archive_job = ArchiveJob(replay(spark, MESSAGES, data_dir), root.path)
    store = CellStore.create(spark, root.path)
    if not (root / "counts_before").exists():
        archive_job.run()
        store_upkeep.merge_counts(
            store, batch_counts(MESSAGES.read(spark, data_dir)), in_bulk=True
        )
    before_df = write_if_absent(
        cells.decode_cells(store.cells()).withColumnRenamed("n", "old_n"),
        root,
        "counts_before",
    )

    erasure.erase_senders(
        archive_job.archive,
        store,
        [sender.encode() for sender in senders.split(",")],
        remove_paths,
    )
    after_df = cells.decode_cells(store.cells()).withColumnRenamed("n", "new_n")
    return before_df.join(after_df, ["row_key", "word"], "left")


def stored_counts_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the store into a typed table of batch time, word and count for analysts."""
    return write_table(
        cells.counts_from_writes(CELL_WRITES.read(spark, data_dir)),
        resolve_output_dir(spark, output, "counts"),
    )


def salted_bulk_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sorted bulk-load files with salted keys that spread each batch over sixteen key ranges.

    Time-ordered keys create a write hotspot on one server. The sort uses range partitioning, so a bucket
    can span as many files as it needs, with non-overlapping key ranges.
    """
    salted_df = cells.with_salted_key(
        cells.current_cells(CELL_WRITES.read(spark, data_dir))
    )
    sorted_df = salted_df.orderBy("bucket", "salted_key", "column_family", "qualifier")
    bulk_load_df = write_table(
        sorted_df, resolve_output_dir(spark, output, "load"), ["bucket"]
    )
    return bulk_load_df.select(*cells.hex_cell_columns(), "bucket", "salted_key")


def cell_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the current cells into clean and quarantine tables, and return those that violate the store layout."""
    validated_df = store_audit.with_invalid_reason(
        cells.current_cells(CELL_WRITES.read(spark, data_dir))
    )
    stored_df = write_clean_and_quarantine(
        validated_df,
        F.col("reason").isNull(),
        resolve_output_dir(spark, output, "cells"),
    )
    return stored_df.filter(F.col("table") == "quarantine").select(
        "write_id", *cells.hex_cell_columns(), "reason"
    )


def store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store against counts recomputed from the messages to find missing, extra and mismatched counts."""
    stored_counts_df = cells.counts_from_writes(CELL_WRITES.read(spark, data_dir))
    return store_audit.reconcile(
        batch_counts(MESSAGES.read(spark, data_dir)), stored_counts_df
    )


def store_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time gaps with no stored rows, and report the size of the first batch after each gap."""
    return store_audit.find_store_gaps(
        cells.counts_from_writes(CELL_WRITES.read(spark, data_dir))
    )


def overwritten_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells overwritten by retries and reruns, and report how their counts changed."""
    return store_audit.find_overwritten_cells(CELL_WRITES.read(spark, data_dir))


def write_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cell write latency and count the batches that exceeded the batch interval."""
    return store_audit.compute_write_latency(CELL_WRITES.read(spark, data_dir))


def store_changes(
    spark: SparkSession,
    data_dir: str,
    since_ms: int = LAST_EXPORT_MS,
    output: str | None = None,
) -> DataFrame:
    """Export store changes since `since_ms`, for incremental backup or replication to another cluster."""
    changes_df = store_audit.get_changes_since(
        CELL_WRITES.read(spark, data_dir), since_ms
    )
    return write_table(changes_df, resolve_output_dir(spark, output, "changes")).select(
        "row_key",
        "column_family",
        F.hex("qualifier").alias("qualifier_hex"),
        "change_type",
        F.hex("old_value").alias("old_value_hex"),
        F.hex("new_value").alias("new_value_hex"),
    )


def store_downsample(
    spark: SparkSession,
    data_dir: str,
    keep_ms: int = HOUR_MS,
    output: str | None = None,
) -> DataFrame:
    """Load the counts table if it is empty, then downsample its old batches to minute grain."""
    path = resolve_output_dir(spark, output, "counts")
    table = HourPartitionedTable(
        spark, path, store_upkeep.TIERED_COUNTS_SCHEMA, "period_end_ms"
    )
    if table.is_empty():
        table.replace(
            store_upkeep.to_tiered_counts(
                cells.counts_from_writes(CELL_WRITES.read(spark, data_dir))
            )
        )
    store_upkeep.downsample(table, keep_ms)
    return table.read()


def bulk_row_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run multiple range scans in one job, each with its own key range, optional word filter and row limit."""
    return store_ranges.scan_ranges(
        CELL_WRITES.read(spark, data_dir), SCAN_REQUESTS.read(spark, data_dir)
    )


def word_range_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total count for each requested word and row key range."""
    counts_df = cells.counts_from_writes(CELL_WRITES.read(spark, data_dir))
    return store_ranges.range_totals(counts_df, SCAN_REQUESTS.read(spark, data_dir))


def store_split_points(
    spark: SparkSession, data_dir: str, n_ranges: int = 16
) -> DataFrame:
    """Choose row keys that split the store into ranges of roughly equal size, to pre-split a table."""
    return store_ranges.split_points(CELL_WRITES.read(spark, data_dir), n_ranges)


def _build_upserted_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    increments: int = N_INCREMENTS,
) -> CellStore:
    store = CellStore.create(spark, resolve_output_dir(spark, output, "store"))
    store_upkeep.upsert_in_increments(
        store, CELL_WRITES.read(spark, data_dir), increments
    )
    return store
