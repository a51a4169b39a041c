"""A time-partitioned table with atomic partition overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.functions.clock import HOUR_MS, round_up
from wordtide.store.filesystem import Folder
from wordtide.store.period_log import create_empty_df

HOUR_COLUMN = "hour_end_ms"


class HourPartitionedTable:
    """A table partitioned as `revision=<n>/hour_end_ms=<h>/`; reads use the latest revision of each hour.

    Writes behave like a dynamic partition overwrite, except that all hours are replaced atomically and
    nothing is deleted, so a job that fails mid-write leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, time_column: str):
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.hour = round_up(F.col(time_column), HOUR_MS)

    def is_empty(self) -> bool:
        return not self._folders_by_hour()

    def read(
        self, first_ms: int | None = None, last_ms: int | None = None
    ) -> DataFrame:
        """Read all rows, or the full contents of each hourly partition that overlaps the given time range."""
        paths = [
            hour_paths[-1]
            for hour, hour_paths in self._folders_by_hour().items()
            if (first_ms is None or hour >= first_ms)
            and (last_ms is None or hour - HOUR_MS < last_ms)
        ]
        if not paths:
            return create_empty_df(self.folder.spark, self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the hourly partitions present in `df`, leaving the others unchanged."""
        revision = max(self.folder.numbers("revision"), default=0) + 1
        typed_df = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema])
        self.folder.publish(
            f"revision={revision}",
            typed_df.withColumn(HOUR_COLUMN, self.hour).hint("rebalance", HOUR_COLUMN),
            [HOUR_COLUMN],
        )

    def superseded(self) -> list[str]:
        """List superseded partition directories for a retention job to remove."""
        return [
            path
            for hour_paths in self._folders_by_hour().values()
            for path in hour_paths[:-1]
        ]

    def _folders_by_hour(self) -> dict[int, list[str]]:
        paths_by_hour: dict[int, list[str]] = {}
        for revision in self.folder.numbers("revision"):
            revision_dir = self.folder / f"revision={revision}"
            for hour in revision_dir.numbers(HOUR_COLUMN):
                paths_by_hour.setdefault(hour, []).append(
                    f"{revision_dir.path}/{HOUR_COLUMN}={hour}"
                )
        return paths_by_hour
