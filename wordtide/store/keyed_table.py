"""A table with one row per key, updated on each streaming trigger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.store.filesystem import Folder
from wordtide.store.period_log import EMPTY_SPAN, TimePartitionedLog, Span
from wordtide.store.workspace import cached

COMPACTION_INTERVAL = 50


class KeyedTable:
    """Upserts and deletes on plain Parquet: changes are appended and reads return each key's latest version.

    The version is the trigger id. A trigger reads only earlier versions, so a retry after a failure
    appends the same rows and is idempotent.

    If the key includes a `time_column`, the table is partitioned by it and a trigger reads only the
    affected periods. Otherwise the table is compacted into a new `generation=<n>` directory every
    `compact_every` versions; older generations are no longer read and may be removed. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        values: str,
        time_column: str | None = None,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self.folder = Folder(spark, path)
        self.keys = StructType.fromDDL(keys).names
        self.values = StructType.fromDDL(values).names
        self.time_column = time_column
        self.compact_every = compact_every
        self._schema = f"{keys}, {values}, version bigint, deleted boolean"

    def read(self, before: int | None = None, span: Span | None = None) -> DataFrame:
        """Return the current snapshot, or the one preceding version `before`, optionally within `span`."""
        return self._latest(self._history(before, span))

    def is_empty(self) -> bool:
        return self._log().is_empty()

    def with_stored(self, df: DataFrame, before: int) -> DataFrame:
        """Add a `stored` struct with each key's values prior to version `before`, or null for a new key."""
        history = self._history(before, self._touched(df)).join(
            df, self.keys, "left_semi"
        )
        stored_df = self._latest(history).select(
            *self.keys, F.struct(*self.values).alias("stored")
        )
        return df.join(stored_df, self.keys, "left")

    def upsert(
        self, df: DataFrame, version: int, delete_if: Column | None = None
    ) -> None:
        """Upsert the given rows, deleting those that match `delete_if`. Keys must be unique."""
        if not self.time_column and version - self._generation() >= self.compact_every:
            self._compact(before=version)
        deleted = F.lit(False) if delete_if is None else delete_if
        self._log().append(self._versioned(df, version, deleted))

    def add(self, deltas: DataFrame, version: int) -> None:
        """Increment the stored values by one row of deltas per key, deleting rows whose values all become zero."""
        all_zero = F.greatest(F.lit(0), *map(F.abs, self.values)) == 0
        if self.is_empty():
            self.upsert(deltas, version, delete_if=all_zero)
            return
        sums = {
            name: F.col(name) + F.coalesce(f"stored.{name}", F.lit(0))
            for name in self.values
        }
        with cached(deltas):
            self.upsert(
                self.with_stored(deltas, before=version).withColumns(sums),
                version,
                delete_if=all_zero,
            )

    def _generation(self) -> int:
        return max(self.folder.numbers("generation"), default=0)

    def _log(self) -> TimePartitionedLog:
        path = f"{self.folder.path}/generation={self._generation()}"
        return TimePartitionedLog(
            self.folder.spark, path, self._schema, self.time_column
        )

    def _versioned(self, df: DataFrame, version: int, deleted: Column) -> DataFrame:
        return df.withColumns({"version": F.lit(version), "deleted": deleted})

    def _touched(self, df: DataFrame) -> Span | None:
        """Return the periods containing the keys in `df`, or None if the table is empty or unpartitioned."""
        if self.is_empty() or not self.time_column:
            return None
        return Span.touched(df, self.time_column) or EMPTY_SPAN

    def _history(self, before: int | None, span: Span | None) -> DataFrame:
        history = self._log().read(span)
        return history if before is None else history.filter(F.col("version") < before)

    def _latest(self, history: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "version").alias(name) for name in (*self.values, "deleted")
        ]
        return (
            history.groupBy(*self.keys)
            .agg(*latest_values)
            .filter(~F.col("deleted"))
            .drop("deleted")
        )

    def _compact(self, before: int) -> None:
        log = self._log()
        snapshot_df = self._versioned(
            self.read(before), before - 1, deleted=F.lit(False)
        )
        self.folder.publish(
            f"generation={before}", log.filed(snapshot_df), log.divided_by
        )
