"""Base class for streaming jobs: a checkpointed query with a `foreachBatch` sink."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

QUERY_DEFAULTS = {
    # Keep state on executor disks instead of the heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let AQE coalesce the partitions of cached DataFrames, so small micro-batches run few tasks.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

TriggerHandler = Callable[[DataFrame, int], None]


class StreamJob(ABC):
    """A streaming DataFrame and its micro-batch handler.

    `job_dir` holds the checkpoint and the job's tables, which must be kept together: starting a job in the
    same directory resumes it. Spark replays any uncommitted micro-batch, so `process` must be
    idempotent for a given trigger ID.
    """

    output_mode = "append"
    query_defaults = QUERY_DEFAULTS

    def __init__(self, stream: DataFrame, job_dir: str):
        self.stream = stream
        self.folder = job_dir
        self.spark = stream.sparkSession

    @abstractmethod
    def process(self, batch_df: DataFrame, trigger_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(
        self, every_ms: int | None = None, process: TriggerHandler | None = None
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger, or an available-now trigger if `every_ms` is unset.

        `process` overrides the job's micro-batch handler, for callers that wrap it.
        """
        trigger = (
            {"processingTime": f"{every_ms} milliseconds"}
            if every_ms
            else {"availableNow": True}
        )
        writer = self.stream.writeStream.foreachBatch(process or self.process)
        writer = writer.outputMode(self.output_mode).trigger(**trigger)
        with _with_default_conf(self.spark, self.query_defaults):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def run(self, every_ms: int | None = None) -> DataFrame:
        """Process all available input, stop the query, and return the result."""
        query = self.start(every_ms)
        try:
            if every_ms:
                query.processAllAvailable()
            else:
                query.awaitTermination()
        finally:
            query.stop()
        return self.result()


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so that a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
