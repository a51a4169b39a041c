"""An append-only Parquet table partitioned by time, so recent rows can be read without a full scan."""

import heapq
import secrets
from collections.abc import Collection, Sequence
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.functions.clock import (
    BATCH_MS,
    MINUTE_MS,
    TEN_MINUTES_MS,
    integer_divide,
    round_down,
)
from wordtide.store.filesystem import Folder

PERIOD_COLUMN = "period_start_ms"
MAX_TIMESTAMP_MS = 2**63 - 1
# Check up to this many partitions by path. Unlike a directory listing, this does not slow down as the table grows.
FEW_PERIODS_THRESHOLD = 4
# Maximum time ranges per filter. Long filters are slow to plan, so extra ranges are merged across the smallest gaps.
MAX_RUNS = 16
# Parquet stores min/max statistics per page, so a filtered scan of a sorted file skips most pages.
PAGE_ROWS = 1024
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": PAGE_ROWS}


class Span(NamedTuple):
    """An inclusive range of epoch milliseconds, optionally restricted to specific partitions and batches."""

    first: int
    last: int
    # A timestamp in each selected partition; None selects all partitions.
    marks: Collection[int] | None = None
    # Inclusive bounds of each run of consecutive selected batches, ascending; None selects all batches.
    runs: Sequence[tuple[int, int]] | None = None

    @classmethod
    def of(
        cls, df: DataFrame, start: Column | str, end: Column | str | None = None
    ) -> "Span | None":
        """Return the span from min(`start`) to max(`end`), or None for empty input. `end` defaults to `start`."""
        first, last = df.agg(F.min(start), F.max(start if end is None else end)).first()
        return None if first is None else cls(first, last)

    @classmethod
    def touched(
        cls, df: DataFrame, time_col: Column | str, step_ms: int = TEN_MINUTES_MS
    ) -> "Span | None":
        """Like `of`, but select only partitions the rows fall in, so one late row adds only one partition.

        `step_ms` must evenly divide the partition period of the table being read.
        """
        time_col = F.col(time_col) if isinstance(time_col, str) else time_col
        first, last, marks = df.agg(
            F.min(time_col),
            F.max(time_col),
            F.collect_set(round_down(time_col, step_ms)),
        ).first()
        return None if first is None else cls(first, last, frozenset(marks))

    @classmethod
    def of_batches(cls, df: DataFrame, time_col: Column) -> "Span | None":
        """Like `touched`, but also exclude two-second batches that have no rows.

        Collects one row per minute to the driver, with a bitmask of its non-empty batches.
        """
        batch_bit = F.call_function(
            "shiftleft",
            F.lit(1),
            integer_divide(F.pmod(time_col, F.lit(MINUTE_MS)), BATCH_MS).cast("int"),
        )
        by_minute = df.groupBy(round_down(time_col, MINUTE_MS)).agg(
            F.bit_or(batch_bit), F.min(time_col), F.max(time_col)
        )
        minutes = sorted(by_minute.collect())
        runs: list[tuple[int, int]] = []
        for minute, bitmask, *_ in minutes:
            for start in (
                minute + i * BATCH_MS
                for i in range(bitmask.bit_length())
                if bitmask >> i & 1
            ):
                runs.append(
                    (
                        runs.pop()[0] if runs and runs[-1][1] == start - 1 else start,
                        start + BATCH_MS - 1,
                    )
                )
        return (
            cls(minutes[0][2], minutes[-1][3], [minute for minute, *_ in minutes], runs)
            if minutes
            else None
        )

    def until(self, last_ms: int) -> "Span":
        """Return this span truncated at `last_ms`."""
        marks = (
            None
            if self.marks is None
            else [mark for mark in self.marks if mark <= last_ms]
        )
        runs = (
            None
            if self.runs is None
            else [run for run in self.runs if run[0] <= last_ms]
        )
        return Span(
            self.first,
            min(self.last, last_ms, runs[-1][1] if runs else last_ms),
            marks,
            runs,
        )

    def contains(self, other: "Span") -> bool:
        return self.first <= other.first and other.last <= self.last

    def meets(self, first_ms: int, last_ms: int) -> bool:
        return self.first <= last_ms and first_ms <= self.last

    def holds(self, column: str) -> Column:
        """Build a predicate for Parquet pushdown. It matches all selected times and may match a few others."""
        in_bounds = F.col(column).between(self.first, self.last)
        runs = self.runs or []
        if len(runs) < 2:
            return in_bounds
        split_indices = heapq.nlargest(
            MAX_RUNS - 1, range(1, len(runs)), key=lambda i: runs[i][0] - runs[i - 1][1]
        )
        merged_runs = [
            (runs[start][0], runs[stop - 1][1])
            for start, stop in pairwise([0, *sorted(split_indices), len(runs)])
        ]
        return in_bounds & F.expr(
            " OR ".join(
                f"{column} >= {first} AND {column} <= {last}"
                for first, last in merged_runs
            )
        )


EMPTY_SPAN = Span(MAX_TIMESTAMP_MS, -MAX_TIMESTAMP_MS)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


class TimePartitionedLog:
    """Rows filed under `[<owner>=<value>/]period_start_ms=<n>/` by a column of epoch milliseconds.

    `owner` names a non-null string column, such as a topic or group, whose values each get a folder
    of their own. Without a time column all rows share one period. If the log `is_sorted`, each file
    is in the order of time, so that reading a few seconds costs a few pages of it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_column: str | None,
        period_ms: int = TEN_MINUTES_MS,
        owner: str | None = None,
        is_sorted: bool = False,
    ):
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.time_column = time_column
        self.period_ms = period_ms
        self.owner = owner
        self.is_sorted = is_sorted
        self.divided_by = (owner, PERIOD_COLUMN) if owner else (PERIOD_COLUMN,)

    def is_empty(self) -> bool:
        return not any(
            name.startswith(f"{self.divided_by[0]}=") for name in self.folder.names()
        )

    def filed(self, df: DataFrame, span: Span | None = None) -> DataFrame:
        """Add the time partition column and rebalance so that a write produces few, evenly sized files.

        Skips the shuffle if `span` is at most one period long, since it then covers at most two time partitions.
        """
        typed_df = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema])
        if not self.time_column:
            return typed_df.withColumn(PERIOD_COLUMN, F.lit(0))
        partitioned_df = typed_df.withColumn(
            PERIOD_COLUMN,
            F.coalesce(round_down(F.col(self.time_column), self.period_ms), F.lit(0)),
        )
        if not span or span.last - span.first > self.period_ms:
            partitioned_df = partitioned_df.hint("rebalance", *self.divided_by)
        return (
            partitioned_df.sortWithinPartitions(*self.divided_by, self.time_column)
            if self.is_sorted
            else partitioned_df
        )

    def append(
        self, df: DataFrame, span: Span | None = None, as_divided: bool = False
    ) -> None:
        """Append rows as new files. With `as_divided`, skip rebalancing so each input partition writes its own files."""
        (
            self.filed(df, EMPTY_SPAN if as_divided else span)
            .write.mode("append")
            # A unique attempt ID prevents this write from committing files left by a failed write.
            .option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
            .options(**SMALL_PAGE_OPTIONS if self.is_sorted else {})
            .partitionBy(*self.divided_by)
            .parquet(self.folder.path)
        )

    def read(self, span: Span | None = None, with_file: bool = False) -> DataFrame:
        """Read all rows, or those within `span`. Partitions outside the span are neither listed nor scanned.

        `with_file` adds a `file` column with each row's URL-encoded file path, relative to the table root.
        """
        df = self._read_paths(self._paths(span), with_file)
        return df.filter(span.holds(self.time_column)) if span else df

    def periods(self, span: Span | None = None) -> set[int]:
        """Return the start times of existing partitions, optionally only those overlapping `span`."""
        return {start for _, start in self._folders(span)}

    def files(self, span: Span | None = None) -> list[str]:
        """List the current data files, optionally only those in partitions overlapping `span`."""
        return sorted(map(unquote, self._read_paths(self._paths(span)).inputFiles()))

    def _read_paths(self, paths: Sequence[str], with_file: bool = False) -> DataFrame:
        spark = self.folder.spark
        if not paths:
            return create_empty_df(
                spark,
                (
                    StructType(list(self.schema)).add("file", "string")
                    if with_file
                    else self.schema
                ),
            )
        stored_schema = StructType(list(self.schema)).add(PERIOD_COLUMN, "long")
        df = (
            spark.read.schema(stored_schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        file_col = F.substring_index(
            "_metadata.file_path", "/", -1 - len(self.divided_by)
        ).alias("file")
        df = df.select(*self.schema.names, *[file_col] if with_file else [])
        # Spark reads an empty-string partition value back as null.
        return df.fillna("", self.owner) if self.owner else df

    def _paths(self, span: Span | None) -> Sequence[str]:
        if span is None:
            return [] if self.is_empty() else [self.folder.path]
        return [
            f"{parent.path}/{PERIOD_COLUMN}={start}"
            for parent, start in self._folders(span)
        ]

    def _folders(self, span: Span | None) -> list[tuple[Folder, int]]:
        parents = [self.folder]
        if self.owner:
            parents = [
                self.folder / name
                for name in self.folder.names()
                if name.startswith(f"{self.owner}=")
            ]
        if span is None:
            return [
                (parent, start)
                for parent in parents
                for start in parent.numbers(PERIOD_COLUMN)
            ]
        period_starts = range(
            span.first // self.period_ms * self.period_ms, span.last + 1, self.period_ms
        )
        if span.marks is not None:
            period_starts = {
                mark // self.period_ms * self.period_ms for mark in span.marks
            }
        return [
            (parent, start)
            for parent in parents
            for start in _find_existing_periods(parent, period_starts)
        ]


def _find_existing_periods(parent: Folder, period_starts: Collection[int]) -> list[int]:
    """Return the period starts that have a partition directory under `parent`."""
    if len(period_starts) <= FEW_PERIODS_THRESHOLD:
        return [
            start
            for start in period_starts
            if (parent / f"{PERIOD_COLUMN}={start}").exists()
        ]
    return [start for start in parent.numbers(PERIOD_COLUMN) if start in period_starts]
