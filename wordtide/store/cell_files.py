"""Parquet layout of a cell store: an append-only write log and a compacted base.

    period_start_ms=<p>/                         first log generation, in ten-minute partitions
    _log/generation=<g>/period_start_ms=<p>/     later log generations; each rewrite starts a new one
    _base/generation=<g>/first_ms=<p>/           a range of periods compacted by rewrite g, with versions resolved
    _base/generation=<g>/_parts.json             manifest of active partitions, read together with the newer log

Every file is sorted by row key timestamp. Non-standard keys are assigned timestamp 0, so every other
partition holds a contiguous key range. A rewrite commits atomically by publishing its manifest.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.functions.cell_bytes import parse_batch_time, make_row_key
from wordtide.functions.clock import TEN_MINUTES_MS, round_down
from wordtide.sources.tables import CELL_KEY
from wordtide.store.filesystem import Folder
from wordtide.store.period_log import (
    SMALL_PAGE_OPTIONS,
    TimePartitionedLog,
    Span,
    create_empty_df,
)

# 13-digit timestamps, for which lexicographic row key order matches chronological order.
ROW_KEY_TIME_RANGE = Span(10**12, 10**13 - 1)
INVALID_KEY_TIME_MS = 0
# Periods are merged until a base partition reaches STRETCH_CELLS cells; FILE_CELLS limits the cells per file.
STRETCH_CELLS = 250_000
FILE_CELLS = 4_000_000
FOLDERS_PER_LISTING = 256
# Sort order of the rows that each task writes to the base.
BASE_SORT_COLUMNS = ("first_ms", "filed_ms", "row_key")

_MANIFEST_FILE = "_parts.json"


class ConcurrentRewriteError(RuntimeError):
    """Raised when two rewrites of the same store overlap. The failed rewrite commits nothing."""


class Part(NamedTuple):
    """A storage partition: one period of a log generation or, if `n_cells` > 0, a range of periods in the base."""

    first_ms: int
    last_ms: int
    generation: int
    n_cells: int = 0

    @property
    def in_base(self) -> bool:
        return self.n_cells > 0

    @property
    def is_stray(self) -> bool:
        return self.first_ms == INVALID_KEY_TIME_MS

    def holds_any(self, sorted_times_ms: Sequence[int]) -> bool:
        return bisect_left(sorted_times_ms, self.first_ms) < bisect_left(
            sorted_times_ms, self.last_ms + 1
        )


class Rewrite(NamedTuple):
    """An in-progress rewrite: its generation, the last committed one (`follows`), and a snapshot of the partitions."""

    generation: int
    follows: int
    parts: list[Part]


def partition_time() -> Column:
    """Return the `filed_ms` column, the timestamp that determines a row's partition."""
    row_key = F.col("row_key")
    time = parse_batch_time(row_key)
    is_valid_key = time.between(ROW_KEY_TIME_RANGE.first, ROW_KEY_TIME_RANGE.last) & (
        row_key == make_row_key(time)
    )
    return F.when(is_valid_key, time).otherwise(INVALID_KEY_TIME_MS).alias("filed_ms")


def period_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count of each non-empty period."""
    return dict(df.groupBy(_period_column()).count().collect())


def select_parts_to_compact(
    parts: Sequence[Part], periods: Collection[int]
) -> list[Part]:
    """Return partitions containing any of the periods, plus adjacent small base partitions to merge with them."""
    sorted_periods = sorted(periods)
    base_parts = [part for part in parts if part.in_base and not part.is_stray]
    end_times = [base_part.last_ms for base_part in base_parts]
    neighbors = {
        bisect_left(end_times, period) + offset
        for period in sorted_periods
        if period != INVALID_KEY_TIME_MS
        for offset in (-1, 0)
    }
    small_parts = {
        part
        for index, part in enumerate(base_parts)
        if index in neighbors and part.n_cells < STRETCH_CELLS
    }
    return [
        part for part in parts if part in small_parts or part.holds_any(sorted_periods)
    ]


def get_compactable_parts(parts: Sequence[Part]) -> set[Part]:
    """Return the compaction candidates: all log partitions and any adjacent pairs of small base partitions."""
    base_parts = [part for part in parts if part.in_base and not part.is_stray]
    small_pairs = [
        pair
        for pair in pairwise(base_parts)
        if all(part.n_cells < STRETCH_CELLS for part in pair)
    ]
    return {part for part in parts if not part.in_base}.union(*small_pairs)


class CellFiles:
    """Lists, reads and writes the partitions of one table. The `columns` schema must include `filed_ms`."""

    def __init__(self, spark: SparkSession, path: str, columns: str, owner: str | None):
        self.folder = Folder(spark, path)
        self._columns = columns
        self._owner = owner
        self._base_schema = StructType.fromDDL(f"{columns}, is_current boolean")
        self._generation = max((self.folder / "_log").numbers("generation"), default=0)

    def generation(self) -> int:
        """Return the log generation that currently accepts writes."""
        while (self.folder / f"_log/generation={self._generation + 1}").exists():
            self._generation += 1
        return self._generation

    def log(self, generation: int) -> TimePartitionedLog:
        path = (
            f"{self.folder.path}/_log/generation={generation}"
            if generation
            else self.folder.path
        )
        return TimePartitionedLog(
            self.folder.spark,
            path,
            self._columns,
            "filed_ms",
            owner=self._owner,
            is_sorted=True,
        )

    def append(
        self, df: DataFrame, span: Span | None = None, as_divided: bool = False
    ) -> None:
        """Append rows to the log, repeating the append if a concurrent rewrite started and may have missed them."""
        written_generation = None
        while written_generation != (generation := self.generation()):
            self.log(generation).append(df, span, as_divided)
            written_generation = generation

    def parts(self, span: Span | None = None) -> list[Part]:
        """Return the active partitions in time order, optionally pruned to those that may hold a batch in `span`."""
        spans = (
            [span]
            if span is None or ROW_KEY_TIME_RANGE.contains(span)
            else [span, Span(INVALID_KEY_TIME_MS, INVALID_KEY_TIME_MS)]
        )
        manifest_generation, manifest_parts = self._listed()
        if span is not None:
            marks = (
                None
                if span.marks is None
                else sorted({INVALID_KEY_TIME_MS, *span.marks})
            )
            manifest_parts = [
                part
                for part in manifest_parts
                if any(
                    query_span.meets(part.first_ms, part.last_ms)
                    for query_span in spans
                )
            ]
            manifest_parts = [
                part
                for part in manifest_parts
                if marks is None or part.holds_any(marks)
            ]
        new_log_parts = {
            _log_part(period, generation)
            for generation in range(manifest_generation, self._generation + 1)
            for query_span in spans
            for period in self.log(generation).periods(query_span)
        }
        return sorted({*manifest_parts, *new_log_parts})

    def read(self, parts: Collection[Part]) -> DataFrame:
        """Read the given partitions. `is_current` flags current versions within the base and is null for log rows."""
        spark = self.folder.spark
        periods_by_generation = defaultdict(list)
        for part in parts:
            if not part.in_base:
                periods_by_generation[part.generation].append(part.first_ms)
        dfs = [
            self.log(generation)
            .read(Span(min(starts), max(starts) + TEN_MINUTES_MS - 1, starts))
            .withColumn("is_current", F.lit(None).cast("boolean"))
            for generation, starts in periods_by_generation.items()
        ]
        if base_paths := [
            f"{self._base(part.generation)}/first_ms={part.first_ms}"
            for part in parts
            if part.in_base
        ]:
            dfs.append(spark.read.schema(self._base_schema).parquet(*base_paths))
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_empty_df(spark, self._base_schema)
        )

    def files(self, parts: Collection[Part]) -> list[str]:
        return sorted(map(unquote, self.read(parts).inputFiles()))

    def begin_rewrite(self) -> Rewrite:
        """Roll the log over to a new generation so that existing partitions receive no new writes."""
        generation = self.generation() + 1
        (self.folder / f"_log/generation={generation}").make()
        manifest_generation, _ = self._listed()
        return Rewrite(
            generation,
            manifest_generation,
            [part for part in self.parts() if part.generation < generation],
        )

    def finish_rewrite(
        self,
        rewrite: Rewrite,
        replaced: Collection[Part],
        writes: DataFrame,
        sizes: Mapping[int, int],
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact `writes` into base partitions and commit them in place of `replaced`.

        `sizes` is their `period_sizes`. Writes are shuffled once, by target `file`, then deduplicated by `resolve`.
        """
        retained_parts = sorted(set(rewrite.parts) - set(replaced))
        new_parts = _merge_periods_into_ranges(
            sizes,
            [part.first_ms for part in retained_parts if part.in_base],
            rewrite.generation,
        )
        if new_parts:
            resolved_df = resolve(
                _repartition_by_file(writes, new_parts, sorted(sizes))
            )
            sorted_df = resolved_df.select(
                *self._base_schema.names, "first_ms"
            ).sortWithinPartitions(*BASE_SORT_COLUMNS)
            row_counts = self._write_base(rewrite, sorted_df)
            new_parts = [
                part._replace(n_cells=row_counts[part.first_ms])
                for part in new_parts
                if part.first_ms in row_counts
            ]
        self._publish(rewrite, [*retained_parts, *new_parts])

    def finish_first_load(self, rewrite: Rewrite, df: DataFrame) -> None:
        """Bulk load the base of an empty store in one pass, without caching and counting the rows first.

        Each period becomes a base partition whose size is then read from the Parquet footers. Spark splits large
        periods across tasks, and the next compaction merges the small ones.
        """
        rebalanced_df = (
            self.typed(df)
            .withColumn("first_ms", _period_column())
            .hint("rebalance", "first_ms")
        )
        invalid_key = F.when(F.col("filed_ms") == INVALID_KEY_TIME_MS, F.col("row_key"))
        sorted_df = rebalanced_df.sortWithinPartitions(
            "first_ms", "filed_ms", invalid_key
        )
        sizes = sorted(
            self._write_base(rewrite, sorted_df, maxRecordsPerFile=FILE_CELLS).items()
        )
        self._publish(
            rewrite,
            [
                _log_part(period, rewrite.generation)._replace(n_cells=n)
                for period, n in sizes
            ],
        )

    def replaced_files(self) -> Iterator[list[str]]:
        """Yield obsolete files that have not been deleted, listing a bounded number of directories at a time."""
        manifest_generation, manifest_parts = self._listed()
        active_part_ids = {
            (part.first_ms, part.generation, part.in_base) for part in manifest_parts
        }
        replaced = []
        for generation in range(manifest_generation):
            base_starts = (self.folder / f"_base/generation={generation}").numbers(
                "first_ms"
            )
            existing_parts = [
                Part(first_ms, first_ms, generation, n_cells=1)
                for first_ms in base_starts
            ]
            existing_parts += [
                _log_part(period, generation)
                for period in sorted(self.log(generation).periods())
            ]
            replaced += [
                part
                for part in existing_parts
                if (part.first_ms, generation, part.in_base) not in active_part_ids
            ]
        for start in range(0, len(replaced), FOLDERS_PER_LISTING):
            if files := self.files(replaced[start : start + FOLDERS_PER_LISTING]):
                yield files

    def typed(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the base schema."""
        return df.select(
            *[F.col(field.name).cast(field.dataType) for field in self._base_schema]
        )

    def _write_base(
        self, rewrite: Rewrite, sorted_df: DataFrame, **options: int
    ) -> dict[int, int]:
        """Write the base partitions and return the row count per `first_ms`, read from the Parquet footers."""
        path = self._base(rewrite.generation)
        sorted_df.write.options(**SMALL_PAGE_OPTIONS, **options).partitionBy(
            "first_ms"
        ).parquet(path)
        return dict(
            self.folder.spark.read.schema(sorted_df.schema)
            .parquet(path)
            .groupBy("first_ms")
            .count()
            .collect()
        )

    def _publish(self, rewrite: Rewrite, parts: Sequence[Part]) -> None:
        if (self._listed()[0], self._generation) != (
            rewrite.follows,
            rewrite.generation,
        ):
            raise ConcurrentRewriteError(
                f"{self.folder.path} was rewritten by another job meanwhile"
            )
        self._list_of(rewrite.generation).publish_text(json.dumps(parts))

    def _base(self, generation: int) -> str:
        return f"{self.folder.path}/_base/generation={generation}"

    def _list_of(self, generation: int) -> Folder:
        return self.folder / f"_base/generation={generation}/{_MANIFEST_FILE}"

    def _listed(self) -> tuple[int, list[Part]]:
        """Return the generation of the last committed rewrite and the partitions in its manifest."""
        for generation in range(self.generation(), 0, -1):
            if self._list_of(generation).exists():
                return generation, [
                    Part(*part)
                    for part in json.loads(self._list_of(generation).read_text())
                ]
        return 0, []


def _period_column() -> Column:
    return round_down(F.col("filed_ms"), TEN_MINUTES_MS).alias("period")


def _log_part(period: int, generation: int) -> Part:
    return Part(period, period + TEN_MINUTES_MS - 1, generation)


def _merge_periods_into_ranges(
    sizes: Mapping[int, int], boundaries: Sequence[int], generation: int
) -> list[Part]:
    """Merge periods into base partitions of the target size, never crossing a boundary. Invalid keys stay separate."""
    boundaries, base_parts = sorted([INVALID_KEY_TIME_MS, *boundaries]), []
    for _, periods in groupby(
        sorted(sizes), key=lambda period: bisect_left(boundaries, period)
    ):
        periods = list(periods)
        remaining = sum(map(sizes.get, periods))
        n_cells = 0
        first_ms = None
        for period in periods:
            first_ms = period if first_ms is None else first_ms
            n_cells = n_cells + sizes[period]
            remaining = remaining - sizes[period]
            if not remaining or min(n_cells, remaining) >= STRETCH_CELLS:
                base_parts.append(
                    Part(first_ms, period + TEN_MINUTES_MS - 1, generation, n_cells)
                )
                n_cells, first_ms = 0, None
    return base_parts


def _repartition_by_file(
    df: DataFrame, base_parts: Sequence[Part], periods: Sequence[int]
) -> DataFrame:
    """Create one Spark partition per output file, hashing on the cell key so that even a very wide row is split."""
    assignments, n_files = [], 0
    for part in base_parts:
        file_range = {
            "first_ms": part.first_ms,
            "first_file": n_files,
            "n_files": -(-part.n_cells // FILE_CELLS),
        }
        part_periods = periods[
            bisect_left(periods, part.first_ms) : bisect_left(periods, part.last_ms)
        ]
        assignments += [{"period": period, **file_range} for period in part_periods]
        n_files += file_range["n_files"]
    assigned_df = df.select("*", _period_column()).join(
        df.sparkSession.createDataFrame(pa.Table.from_pylist(assignments)), "period"
    )
    file_id = F.col("first_file") + F.pmod(F.xxhash64(*CELL_KEY), "n_files")
    return assigned_df.select(
        *df.columns, "first_ms", file_id.cast("int").alias("file")
    ).repartitionById(n_files, "file")
