"""Read archived Parquet as a stream."""

import hashlib
import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.sources.tables import Table
from wordtide.store.filesystem import Folder

MAX_FILES_PER_TRIGGER = 1_000
# Minimum row count that justifies the overhead of a separate file and task.
MIN_ROWS_PER_TASK = 10_000

# File listings and scans format the URI scheme prefix differently.
_URI_SCHEME_PATTERN = r"^[^/]*/+"
_PARTS_PREFIX = "parts-of-"


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream a Parquet file, or a directory that may receive new files, with a file limit per trigger."""
    if Folder(spark, path).is_file():
        # Spark's file source only accepts directories and globs, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_trigger, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(path)


def replay(spark: SparkSession, table: Table, data_dir: str) -> DataFrame:
    """Stream a table directly from its source path."""
    return stream_files(spark, table.path(data_dir), table.schema)


def replay_in_parts(
    spark: SparkSession, table: Table, data_dir: str, job_dir: str, min_triggers: int
) -> DataFrame:
    """Stream each existing and future row of a table exactly once, over at least `min_triggers` triggers.

    A trigger reads whole files. If there are too few when the job in `job_dir` first starts, they are split
    into smaller files, which are staged there and read instead of the originals. All other files, including
    those added later, are read in place, so the streamed rows do not depend on the file count.
    """
    staging_dir = Folder(spark, f"{job_dir}/input/{table.name}")
    files = table.read(spark, data_dir).inputFiles()
    if (
        len(files) < min_triggers
        and not Folder(spark, f"{job_dir}/checkpoint").exists()
    ):
        for file in files:
            _stage_file_parts(
                table.read(spark, data_dir), file, staging_dir, min_triggers
            )

    source_df = stream_files(
        spark,
        table.path(data_dir),
        table.schema,
        _files_per_trigger(len(files), min_triggers),
    )
    staged_digests = [
        name.removeprefix(_PARTS_PREFIX)
        for name in staging_dir.names()
        if name.startswith(_PARTS_PREFIX)
    ]
    if not staged_digests:
        return source_df
    parts_glob = f"{staging_dir.path}/{_PARTS_PREFIX}*"
    n_parts = len(spark.read.schema(table.schema).parquet(parts_glob).inputFiles())
    parts_df = stream_files(
        spark, parts_glob, table.schema, _files_per_trigger(n_parts, min_triggers)
    )
    return parts_df.union(source_df.filter(~_file_digest().isin(staged_digests)))


def _stage_file_parts(
    df: DataFrame, file: str, staging_dir: Folder, min_triggers: int
) -> None:
    digest = hashlib.sha256(re.sub(_URI_SCHEME_PATTERN, "", file).encode()).hexdigest()
    file_df = df.filter(_file_digest() == digest)
    n_rows = file_df.count()
    n_tasks = min(
        n_rows // (min_triggers * MIN_ROWS_PER_TASK) + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if n_rows:
        staging_dir.publish(
            _PARTS_PREFIX + digest,
            file_df,
            maxRecordsPerFile=_part_size(n_rows, min_triggers * n_tasks),
        )


def _file_digest() -> Column:
    """Return a hash of each row's source file path. Filtering on it prunes files without opening them."""
    return F.sha2(F.regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, ""), 256)


def _files_per_trigger(n_files: int, min_triggers: int) -> int:
    return min(_part_size(n_files, min_triggers), MAX_FILES_PER_TRIGGER)


def _part_size(total: int, min_parts: int) -> int:
    """Return a part size that splits `total` as evenly as possible into at least `min_parts` parts, if feasible."""
    even_size = math.ceil(total / min_parts)
    return max(even_size if even_size * (min_parts - 1) < total else even_size - 1, 1)
