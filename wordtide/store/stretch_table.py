"""A table of activity intervals, such as sessions, that are extended and merged as a stream advances."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.ordered import sessionize_intervals
from wordtide.store.keyed_table import KeyedTable
from wordtide.store.period_log import MAX_TIMESTAMP_MS, Span
from wordtide.store.workspace import cached

BOUND_COLUMNS = ("first_ms", "last_ms")


class IntervalTable:
    """Stores intervals from `first_ms` to `last_ms` per key, merging those at most `max_gap_ms` apart.

    Input may arrive out of order: a late interval can extend a stored one backwards or bridge two. `merges`
    are the aggregate expressions for a merged interval's values and may reference its `stretch_start`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        values: str,
        max_gap_ms: int,
        merges: Sequence[Column],
    ):
        # Partition by end time so the intervals that recent rows can still extend are in the latest partitions.
        self.table = KeyedTable(
            spark, path, f"{keys}, first_ms bigint, last_ms bigint", values, "last_ms"
        )
        self.keys = [name for name in self.table.keys if name not in BOUND_COLUMNS]
        self.max_gap_ms = max_gap_ms
        self.merges = merges

    def read(self) -> DataFrame:
        return self.table.read()

    def extend(self, new_intervals: DataFrame, version: int) -> None:
        """Merge new intervals, which must have the table's columns, with stored ones within `max_gap_ms`."""
        if self.table.is_empty():
            self._merge(new_intervals, self.table.read(), version)
            return
        with cached(new_intervals):
            span = Span.of(new_intervals, "first_ms", "last_ms")
            if span:
                stored_intervals = self.table.read(
                    before=version,
                    span=Span(span.first - self.max_gap_ms, MAX_TIMESTAMP_MS),
                )
                candidates = stored_intervals.filter(
                    F.col("first_ms") <= span.last + self.max_gap_ms
                )
                self._merge(
                    new_intervals,
                    candidates.join(new_intervals, self.keys, "left_semi"),
                    version,
                )

    def _merge(
        self, new_intervals: DataFrame, stored_intervals: DataFrame, version: int
    ) -> None:
        all_intervals = new_intervals.withColumn("is_new", F.lit(True)).unionByName(
            stored_intervals.withColumn("is_new", F.lit(False))
        )
        merged_intervals = (
            sessionize_intervals(
                all_intervals, self.keys, *BOUND_COLUMNS, self.max_gap_ms
            )
            .groupBy(*self.keys, "stretch_start")
            .agg(
                F.struct(
                    F.min("first_ms").alias("first_ms"),
                    F.max("last_ms").alias("last_ms"),
                ).alias("merged"),
                F.collect_list(
                    F.when(~F.col("is_new"), F.struct(*BOUND_COLUMNS))
                ).alias("absorbed"),
                F.bool_or("is_new").alias("changed"),
                *self.merges,
            )
            .filter("changed")
        )
        changes = merged_intervals.select(
            "*", F.inline(F.array_union(F.array("merged"), "absorbed"))
        )
        self.table.upsert(
            changes, version, delete_if=F.struct(*BOUND_COLUMNS) != F.col("merged")
        )
