"""Directories for output and intermediate tables, under the cluster's shared `spark.checkpoint.dir`."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.store.filesystem import Folder

SHARED_DIR_CONF = "spark.checkpoint.dir"
# Text takes about 50x its stored size in memory once exploded to one row per word or phrase.
TEXT_BYTES_PER_TASK = 6 << 20

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wordtide-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output: str | None, name: str) -> str:
    """Return `output` if set, otherwise a unique path under the shared directory."""
    return output or f"{get_shared_dir(spark)}/wordtide/{name}-{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """Return a new path under the shared directory that is cleaned up when the application exits."""
    parent = Folder(spark, resolve_output_dir(spark, None, "scratch"))
    parent.make_temporary()
    return f"{parent.path}/{name}"


def write_table(
    rows: DataFrame, path: str, divided_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows as a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.partitionBy(*divided_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_if_absent(rows: DataFrame, folder: Folder, name: str) -> DataFrame:
    """Write table `name` under `folder` unless a previous run already did, and return the stored table."""
    folder.publish(name, rows)
    return rows.sparkSession.read.schema(rows.schema).parquet((folder / name).path)


def write_clean_and_quarantine(
    rows: DataFrame, is_clean: Column, path: str
) -> DataFrame:
    """Write the `table=clean` and `table=quarantine` partitions in one pass and read both back."""
    labeled_df = rows.withColumn(
        "table", F.when(is_clean, "clean").otherwise("quarantine")
    )
    return write_table(labeled_df, path, ["table"])


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize rows to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate
    size statistics, so it can choose between a broadcast join and a shuffle join.
    """
    return write_table(rows, new_scratch_dir(rows.sparkSession, name))


class IterationCheckpointer:
    """Checkpoints an iterative computation, keeping at most two checkpoints in shared storage at a time."""

    def __init__(self, name: str):
        self.name = name
        self._discard_latest: Callable[[], None] = lambda: None

    def store(self, rows: DataFrame) -> DataFrame:
        """Like `materialize`, but delete the previous checkpoint after a successful write, invalidating its DataFrame."""
        folder = Folder(
            rows.sparkSession, resolve_output_dir(rows.sparkSession, None, "scratch")
        )
        cleanup = folder.make_temporary()
        checkpointed_df = write_table(rows, f"{folder.path}/{self.name}")
        self._discard_latest()
        self._discard_latest = cleanup
        return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows for reuse across actions and unpersist them on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def leading(items: Sequence) -> Iterator[Sequence]:
    """Yield prefixes of length 1, 4, 16, ... for an incremental search, excluding the full sequence."""
    prefix_length = 1
    while prefix_length < len(items):
        yield items[:prefix_length]
        prefix_length *= 4


def get_target_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def estimate_text_partitions(rows: DataFrame) -> int:
    """Estimate the partition count at `TEXT_BYTES_PER_TASK` of source data each, ignoring sources of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return max(
        math.ceil(
            sum(size for size in sizes if size < unknown_size) / TEXT_BYTES_PER_TASK
        ),
        1,
    )


def repartition_large_texts(texts: DataFrame) -> DataFrame:
    """Repartition texts before tokenization if the default parallelism would give each task too much data."""
    n_partitions = estimate_text_partitions(texts)
    return (
        texts.repartition(n_partitions)
        if n_partitions > texts.sparkSession.sparkContext.defaultParallelism
        else texts
    )


def materialize_with_scaled_partitions(rows: DataFrame, name: str) -> DataFrame:
    """Like `materialize`, but scale the shuffle partition count with input size. AQE coalesces small partitions."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_INITIAL_PARTITIONS_CONF, None)
    conf.set(
        _INITIAL_PARTITIONS_CONF,
        max(
            estimate_text_partitions(rows),
            int(previous_value or conf.get("spark.sql.shuffle.partitions")),
        ),
    )
    try:
        return materialize(rows, name)
    finally:
        if previous_value is None:
            conf.unset(_INITIAL_PARTITIONS_CONF)
        else:
            conf.set(_INITIAL_PARTITIONS_CONF, previous_value)
