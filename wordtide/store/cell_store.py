"""Parquet-backed wide-column store for counts."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.functions.cell_bytes import (
    COUNTS_FAMILY,
    COUNTS_TABLE,
    ROW_KEY_SUFFIX,
    parse_batch_time,
    make_row_key,
)
from wordtide.operators.cells import (
    ALL_KEYS,
    KeyRange,
    counts_from_cells,
    current_cells,
    decode_cells,
    next_write_time,
    narrow_key_range,
    scan,
    counts_from_writes,
)
from wordtide.sources.tables import CELL_KEY, CELL_WRITES
from wordtide.store.cell_files import (
    BASE_SORT_COLUMNS,
    ROW_KEY_TIME_RANGE,
    INVALID_KEY_TIME_MS,
    CellFiles,
    Part,
    partition_time,
    get_compactable_parts,
    period_sizes,
    select_parts_to_compact,
)
from wordtide.store.filesystem import Folder
from wordtide.store.period_log import (
    MAX_TIMESTAMP_MS,
    EMPTY_SPAN,
    TimePartitionedLog,
    Span,
)
from wordtide.store.workspace import cached, leading

FAMILIES_DIR = "_families"
IMPORTS_DIR = "_imports"
IMPORT_WRITER = "import"
# Per-write metadata: the writer, the trigger id (streaming jobs only) and the partition timestamp.
_METADATA_SCHEMA = "writer string, trigger_id bigint, filed_ms bigint"
_VERSION_COLUMNS = ("written_at", "write_id", "cell_value")
# Bits left in a long after packing a 13-digit timestamp.
_HASH_BITS = 19


class MissingTableError(LookupError):
    """Raised when the table or the requested column family has not been created."""


class CellStore:
    """A last-write-wins table of cells, with versions ordered by write time and then write id.

    Writes are appended to a log, and neither their order nor duplicates affect the result. `rewrite` compacts
    them into a base of resolved cells, so reads only deduplicate cells that were updated after compaction.
    If an `owner` column is given, each of its values has separate cells and its own directory in the log.
    """

    def __init__(self, spark: SparkSession, path: str, owner: str | None = None):
        self.owners = [owner] if owner else []
        self.key = [*self.owners, *CELL_KEY]
        columns = [
            *(f"{name} string" for name in self.owners),
            CELL_WRITES.schema,
            _METADATA_SCHEMA,
        ]
        self._files = CellFiles(spark, path, ", ".join(columns), owner)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        table: str = COUNTS_TABLE,
        families: Sequence[str] = (COUNTS_FAMILY,),
        owner: str | None = None,
    ) -> "CellStore":
        """Create a table and its column families under `root`, preserving any existing cells."""
        for family in families:
            Folder(spark, f"{root}/{table}/{FAMILIES_DIR}/{family}").make()
        return cls(spark, f"{root}/{table}", owner)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        table: str = COUNTS_TABLE,
        family: str = COUNTS_FAMILY,
        owner: str | None = None,
    ) -> "CellStore":
        """Open a table, raising `MissingTableError` unless it was created with the column family."""
        if family not in Folder(spark, f"{root}/{table}/{FAMILIES_DIR}").names():
            raise MissingTableError(
                f"{root} has no table {table} with column family {family}; create it first"
            )
        return cls(spark, f"{root}/{table}", owner)

    @property
    def log(self) -> TimePartitionedLog:
        """The log generation that currently accepts writes."""
        return self._files.log(self._files.generation())

    def put(self, writes: DataFrame, as_divided: bool = False) -> None:
        """Append rows with the `cell_writes` schema unchanged. Empty input is a no-op."""
        self._files.append(
            _add_write_metadata(writes, IMPORT_WRITER), as_divided=as_divided
        )

    def put_once(self, import_name: str, writes: DataFrame) -> None:
        """Append writes unless the named import already completed. Retrying a partial import only adds duplicates."""
        marker = self._files.folder / f"{IMPORTS_DIR}/{import_name}"
        if not marker.exists():
            self.put(writes)
            marker.make()

    def write(
        self,
        cells: DataFrame,
        writer: str,
        trigger_id: int | None = None,
        span: Span | None = None,
    ) -> None:
        """Append new cells with their `written_at`. Passing a short `span` of batch times avoids a shuffle."""
        self._files.append(
            _add_write_metadata(self.with_ids(cells, writer), writer, trigger_id), span
        )

    def with_ids(self, cells: DataFrame, writer: str) -> DataFrame:
        """Add `write_id`, a content hash that is deterministic across task retries."""
        return cells.withColumn(
            "write_id", _write_id(F.lit(writer), *self.key, "cell_value", "written_at")
        )

    def load(self, cells: DataFrame, writer: str = IMPORT_WRITER) -> None:
        """Bulk load writes, at most one per cell, directly into the base so that reads need not deduplicate them.

        Intended for large loads, since it rewrites every affected base partition. Counts as a `rewrite`.
        """
        self.rewrite(EMPTY_SPAN, added=_add_write_metadata(cells, writer))

    def rewrite(
        self,
        span: Span | None = None,
        *,
        added: DataFrame | None = None,
        corrected: DataFrame | None = None,
    ) -> None:
        """Compact the log, or its periods overlapping `span`, into the base and merge small base partitions.

        The commit is atomic, so an interrupted rewrite changes no cells. Concurrent writes are allowed, but only
        one rewrite may run at a time. Each counting job's last write to a cell is retained even if another writer
        superseded it, since that job may still increment it. `corrected` has one row per cell to correct, with a
        `cell_value` that applies retroactively to all of its writes; null deletes the cell.
        """
        if (
            added is None
            and corrected is None
            and not get_compactable_parts(self._files.parts(span))
        ):
            return
        rewrite = self._files.begin_rewrite()
        if added is not None and corrected is None and not rewrite.parts:
            self._files.finish_first_load(
                rewrite, added.withColumn("is_current", F.lit(True))
            )
            return
        with ExitStack() as caches:
            sizes = (
                {}
                if added is None
                else period_sizes(caches.enter_context(cached(added)))
            )
            periods = {
                *sizes,
                *(
                    part.first_ms
                    for part in get_compactable_parts(self._files.parts(span))
                ),
            }
            if corrected is not None:
                periods.update(
                    period_sizes(_add_write_metadata(corrected, IMPORT_WRITER))
                )
            replaced = select_parts_to_compact(rewrite.parts, periods)
            writes = self._files.read(replaced)
            if added is not None:
                writes = writes.unionByName(
                    self._files.typed(added.withColumn("is_current", F.lit(None)))
                )
            if replaced:
                sizes = period_sizes(writes)
            resolve = self._resolved
            if corrected is not None:
                corrections = corrected.select(
                    *self.key,
                    partition_time(),
                    F.struct("cell_value").alias("correction"),
                )
                writes, resolve = (
                    writes.unionByName(corrections, allowMissingColumns=True),
                    self._corrected,
                )
            self._files.finish_rewrite(rewrite, replaced, writes, sizes, resolve)

    def files(self) -> list[str]:
        """Return the active data files."""
        return self._files.files(self._files.parts())

    def replaced_files(self) -> Iterator[list[str]]:
        """Yield bounded batches of files that were replaced by a rewrite but not yet deleted."""
        return self._files.replaced_files()

    def writes(self) -> DataFrame:
        """Return all writes not dropped by a rewrite, usable as input to any `cell_writes` analysis."""
        return self._files.read(self._files.parts()).drop(
            "writer", "trigger_id", "filed_ms", "is_current"
        )

    def cells(self) -> DataFrame:
        """Return the current version of every cell. Only cells with a write in the log are aggregated."""
        unchanged_cells, unresolved_writes = self._settled_and_open(self._files.parts())
        # Spark sorts much faster on a high-cardinality leading column, which none of the key columns provides.
        time = F.coalesce(
            parse_batch_time(F.col("row_key")), F.lit(INVALID_KEY_TIME_MS)
        )
        sort_prefix = F.shiftleft(time, _HASH_BITS) + F.pmod(
            F.hash(*self.key), F.lit(1 << _HASH_BITS)
        )
        resolved_df = current_cells(
            unresolved_writes.withColumn("place", sort_prefix), ["place", *self.key]
        )
        return unchanged_cells.select(*self.key, *_VERSION_COLUMNS).union(
            resolved_df.drop("place")
        )

    def counts(self, span: Span | None = None) -> DataFrame:
        """Return current counts as `(batch_time_ms, word, n)` for time series analysis, optionally within `span`."""
        unchanged_cells, unresolved_writes = self._settled_and_open(
            self._files.parts(span)
        )
        in_span = (
            F.col("filed_ms").between(span.first, span.last) if span else F.lit(True)
        )
        return counts_from_cells(unchanged_cells.filter(in_span)).union(
            counts_from_writes(unresolved_writes.filter(in_span))
        )

    def scan(
        self,
        limit: int,
        keys: KeyRange = ALL_KEYS,
        reverse: bool = False,
        words: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the first `limit` rows in a key range, or the last if `reverse`, in the format of `cells.scan`.

        Partitions are read in key order until enough rows are found, and those past the last such row are pruned.
        Non-standard keys can sort anywhere, so their partition is always included.

        If `words` is given, only their cells are read and numbered, and rows with none do not count towards the limit.
        """
        word_filter = (
            F.lit(True)
            if words is None
            else F.col("qualifier").isin([word.encode() for word in words])
        )

        def read_filtered(selected_parts: Sequence[Part]) -> DataFrame:
            return self._files.read(selected_parts).filter(word_filter)

        parts = _prune_parts(self._files.parts(), keys)
        sorted_parts = [part for part in parts if not part.is_stray]
        if reverse:
            sorted_parts.sort(key=lambda part: part.last_ms, reverse=True)
        keys = narrow_key_range(
            keys, map(read_filtered, leading(sorted_parts)), limit, reverse
        )
        return scan(read_filtered(_prune_parts(parts, keys)), limit, keys, reverse)

    def cells_by_word(self, span: Span | None = None) -> DataFrame:
        """Return the latest write per `batch_time_ms` and `word`, partitioned like counts for a shuffle-free join."""
        writes = self._batches(span).withColumn(
            "word", F.col("qualifier").cast("string")
        )
        is_count_cell = (F.col("column_family") == COUNTS_FAMILY) & (
            F.col("row_key") == make_row_key(writes.batch_time_ms)
        )
        return current_cells(
            writes.filter(is_count_cell), [*self.owners, "batch_time_ms", "word"]
        )

    def counts_written_by(
        self, writer: str, last_trigger_id: int, span: Span
    ) -> DataFrame:
        """Return every count that one counting job wrote to batches in `span`, up to and including `last_trigger_id`.

        The span filter is pushed down to the scan, which skips the files and pages of other batches.
        """
        writes = self._batches(span).filter(
            (F.col("writer") == writer) & (F.col("trigger_id") <= last_trigger_id)
        )
        return decode_cells(
            writes, *self.owners, "batch_time_ms", "trigger_id", "written_at"
        )

    def reached_by(self, writer: str, since_ms: int) -> int:
        """Return an upper bound on a writer's batch times, exact if its latest batch is at or after `since_ms`.

        The newest partitions are read first, so the cost does not grow with the age of the store.
        """
        since_ms = max(since_ms, ROW_KEY_TIME_RANGE.first)
        parts = self._files.parts(Span(since_ms, MAX_TIMESTAMP_MS))
        parts.sort(key=lambda part: (part.is_stray, part.last_ms), reverse=True)
        time, high_watermark = parse_batch_time(F.col("row_key")), since_ms - 1
        for selected_parts in [*leading(parts), parts] if parts else []:
            latest_ms = (
                self._files.read(selected_parts)
                .filter(F.col("writer") == writer)
                .agg(F.max(time))
                .first()[0]
            )
            high_watermark = (
                high_watermark if latest_ms is None else max(high_watermark, latest_ms)
            )
            if not any(
                part.is_stray or part.last_ms > high_watermark
                for part in parts[len(selected_parts) :]
            ):
                break
        return high_watermark

    def _batches(self, span: Span | None) -> DataFrame:
        """Return writes with `batch_time_ms` added. Filtering by `span` may also return some writes outside it."""
        writes = self._files.read(self._files.parts(span))
        partition_ms = F.col("filed_ms")
        if span and ROW_KEY_TIME_RANGE.contains(span):
            return writes.filter(span.holds("filed_ms")).withColumn(
                "batch_time_ms", partition_ms
            )
        timestamped_df = writes.withColumn(
            "batch_time_ms", parse_batch_time(F.col("row_key"))
        )
        return (
            timestamped_df.filter(
                span.holds("filed_ms") | (partition_ms == INVALID_KEY_TIME_MS)
            )
            if span
            else timestamped_df
        )

    def _settled_and_open(self, parts: Sequence[Part]) -> tuple[DataFrame, DataFrame]:
        """Return the current base cells with no updates in the log, and the candidate versions of all other cells.

        Base partitions with no log writes in any of their periods skip the join.
        """
        log_parts = [part for part in parts if not part.in_base]
        log_df = self._files.read(log_parts)
        periods = [part.first_ms for part in log_parts]
        base_parts = {part for part in parts if part.in_base}
        dirty_parts = {part for part in base_parts if part.holds_any(periods)}
        columns = [*self.key, *_VERSION_COLUMNS, "filed_ms"]
        log_df = log_df.select(*columns)
        clean_df = (
            self._files.read(base_parts - dirty_parts)
            .filter("is_current")
            .select(*columns)
        )
        if not dirty_parts:
            return clean_df, log_df
        dirty_df = self._files.read(dirty_parts).filter("is_current").select(*columns)
        updated_keys = log_df.select(*self.key)
        # Identical filters let the two joins reuse a single shuffle of each side.
        has_key = reduce(and_, [F.col(name).isNotNull() for name in self.key])
        keyed_df = dirty_df.filter(has_key)
        updated_keys = updated_keys.filter(has_key).distinct()
        unchanged_cells = clean_df.union(dirty_df.filter(~has_key)).unionByName(
            keyed_df.join(updated_keys, self.key, "left_anti")
        )
        return unchanged_cells, log_df.unionByName(
            keyed_df.join(updated_keys, self.key, "left_semi")
        )

    def _resolved(self, partitioned_df: DataFrame) -> DataFrame:
        """Deduplicate writes partitioned by `file`, keeping each cell's current write and each counting job's last.

        The window and the output files share one sort. A row with a `correction` is not a write; its value is
        propagated to that cell's writes as `corrected`.
        """
        job = F.col("job")
        version = F.struct(*_VERSION_COLUMNS, "writer", "trigger_id")
        other_key_columns = [
            name for name in reversed(self.key) if name not in BASE_SORT_COLUMNS
        ]
        version_window = Window.partitionBy(
            *BASE_SORT_COLUMNS, *other_key_columns, "file"
        ).orderBy(job, *map(F.desc, (*_VERSION_COLUMNS, "writer", "trigger_id")))
        cell_window = version_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_columns = {
            "is_last": F.lag("file").over(version_window).isNull()
            | ~F.lag(job).over(version_window).eqNullSafe(job),
            "is_latest": version == F.max(version).over(cell_window),
            "is_open": F.max(
                F.col("is_current").isNull() & F.col("writer").isNotNull()
            ).over(cell_window),
        }
        if "correction" in partitioned_df.columns:
            window_columns["corrected"] = F.max("correction").over(cell_window)
        flagged_df = partitioned_df.withColumn(
            "job", F.when(F.col("trigger_id").isNotNull(), F.col("writer"))
        ).withColumns(window_columns)
        is_current = F.when(F.col("is_open"), F.col("is_latest")).otherwise(
            F.col("is_current")
        )
        return flagged_df.filter(
            F.col("is_last") & (is_current | job.isNotNull())
        ).withColumn("is_current", is_current)

    def _corrected(self, partitioned_df: DataFrame) -> DataFrame:
        """Apply corrections. A changed write gets a new id and, if current, a later timestamp so exports detect it."""
        corrected_value = F.col("corrected.cell_value")
        writes = self._resolved(partitioned_df).filter(F.col("correction").isNull())
        retained_df = writes.filter(
            F.col("corrected").isNull() | corrected_value.isNotNull()
        )
        is_changed = corrected_value != F.col("cell_value")
        written_at = F.col("written_at")
        return retained_df.withColumns(
            {
                "cell_value": F.coalesce(corrected_value, "cell_value"),
                "write_id": F.when(
                    is_changed, _write_id("write_id", corrected_value)
                ).otherwise(F.col("write_id")),
                "written_at": F.when(
                    is_changed & F.col("is_current"), next_write_time(written_at)
                ).otherwise(written_at),
            }
        )


def _prune_parts(parts: Sequence[Part], keys: KeyRange) -> list[Part]:
    return [
        part
        for part in parts
        if part.is_stray
        or keys.meets(
            f"{part.first_ms:013}",
            f"{min(part.last_ms, ROW_KEY_TIME_RANGE.last)}{ROW_KEY_SUFFIX}",
        )
    ]


def _write_id(*columns: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def _add_write_metadata(
    writes: DataFrame, writer: str, trigger_id: int | None = None
) -> DataFrame:
    trigger = F.lit(trigger_id).cast("long")
    return writes.withColumns(
        {"writer": F.lit(writer), "trigger_id": trigger, "filed_ms": partition_time()}
    )
