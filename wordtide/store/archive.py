"""Deduplicated archive of the message stream, with delivery counts and support for record erasure."""

from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import HOUR_MS
from wordtide.sources.tables import MESSAGES, RECORD_KEY
from wordtide.store.filesystem import RemovePathsFn
from wordtide.store.period_log import MAX_TIMESTAMP_MS, TimePartitionedLog, Span
from wordtide.store.workspace import materialize

FILES_PER_DELETE_BATCH = 10_000

# One row per record and trigger; `n_deliveries` is the number of times that trigger read the record.
_ARCHIVE_SCHEMA = (
    f"{MESSAGES.schema}, arrival_ms bigint, trigger_id bigint, n_deliveries bigint"
)
_ROW_KEY = [*RECORD_KEY, "trigger_id"]


def has_duplicates(df: DataFrame) -> bool:
    """Return whether any archived row is duplicated, e.g. after an interrupted erasure. Only keys are shuffled."""
    return not df.groupBy(*_ROW_KEY).count().filter(F.col("count") > 1).isEmpty()


class ArchiveTable:
    """Messages partitioned by topic and arrival hour. Files replaced by an erasure are skipped until deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = TimePartitionedLog(
            spark, path, _ARCHIVE_SCHEMA, "arrival_ms", HOUR_MS, owner="topic"
        )
        self._replaced = TimePartitionedLog(
            spark, f"{path}_replaced", "file string", None
        )

    def read(self, span: Span | None = None) -> DataFrame:
        return self._with_files(span).select(*self.log.schema.names)

    def erase(self, is_erased: Column, arrival_span: Span) -> None:
        """Rewrite the affected files without the rows matching `is_erased`, which must fall within `arrival_span`."""
        archive_df = self._with_files(
            arrival_span._replace(first=-MAX_TIMESTAMP_MS, last=MAX_TIMESTAMP_MS)
        )
        affected_files_df = materialize(
            archive_df.filter(is_erased).select("file").distinct(), "tainted"
        )
        if not affected_files_df.isEmpty():
            retained_df = archive_df.filter(~is_erased).join(
                affected_files_df, "file", "left_semi"
            )
            # A previous attempt may have already copied some of the retained rows.
            if has_duplicates(archive_df):
                unaffected_df = archive_df.join(affected_files_df, "file", "left_anti")
                self.log.append(
                    retained_df.dropDuplicates(_ROW_KEY).join(
                        unaffected_df, _ROW_KEY, "left_anti"
                    )
                )
            else:
                self.log.append(retained_df, as_divided=True)
            self._replaced.append(affected_files_df)

    def hand_over(self, remove_paths: RemovePathsFn) -> None:
        """Call `remove_paths` on the remaining replaced files, then on their manifest once all are deleted."""
        replaced_files = (
            self.log.folder / unquote(row.file)
            for row in self._replaced.read().toLocalIterator()
        )
        existing_files = (file for file in replaced_files if file.exists())
        all_deleted = True
        while file_batch := list(islice(existing_files, FILES_PER_DELETE_BATCH)):
            remove_paths([file.path for file in file_batch])
            all_deleted = all_deleted and not any(file.exists() for file in file_batch)
        if all_deleted and (manifest_files := self._replaced.files()):
            remove_paths(manifest_files)

    def _with_files(self, span: Span | None) -> DataFrame:
        return self.log.read(span, with_file=True).join(
            self._replaced.read(), "file", "left_anti"
        )


class MessageArchive:
    """Archive that stores each record once in `records`, and repeat deliveries in later triggers in `redeliveries`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.records = ArchiveTable(spark, f"{base_dir}/archive")
        self.redeliveries = ArchiveTable(spark, f"{base_dir}/redeliveries")
        self.tables = self.redeliveries, self.records

    def deliveries(self, span: Span | None = None) -> DataFrame:
        """Return messages with their `n_deliveries`, from which the counts can be recomputed exactly.

        Evaluating `n_deliveries` raises an error if the archive was written without that column.
        """
        # Deduplicate the redeliveries, because a retried trigger appends them again.
        deliveries_df = self.records.read(span).union(
            self.redeliveries.read(span).distinct()
        )
        missing_count_error = F.raise_error(
            f"{self.records.log.folder.path} does not say how often its records were delivered"
        )
        return deliveries_df.withColumn(
            "n_deliveries", F.coalesce("n_deliveries", missing_count_error)
        )
