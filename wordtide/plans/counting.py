"""The word count pipeline, as end-to-end jobs and as individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import BATCH_MS, TEN_MINUTES_MS, batch_time
from wordtide.operators import backlog, cells, store_upkeep, words
from wordtide.sources.replay import replay, replay_in_parts
from wordtide.sources.tables import (
    CELL_WRITES,
    CONSUMER_GROUPS,
    DOCUMENTS,
    MESSAGES,
    OFFSET_COMMITS,
    PARTITION_KEY,
    RECORD_KEY,
)
from wordtide.store.cell_store import CellStore
from wordtide.store.filesystem import Folder
from wordtide.store.period_log import Span
from wordtide.store.positions import OffsetTable
from wordtide.store.workspace import materialize, resolve_output_dir, write_table
from wordtide.streaming.counting import CountJob, trigger_time
from wordtide.streaming.groups import ResumedGroupJob, create_multi_group_count_job
from wordtide.streaming.heartbeat import HeartbeatJob
from wordtide.streaming.launch import create_count_job, parse_job_arguments
from wordtide.streaming.preview import PreviewJob
from wordtide.streaming.recovery import (
    TRIGGERS_FOR_FAILURE,
    fail_after_write,
    run_with_failure,
)

# Job defaults: consumer group, raw CLI arguments and stop time (2024-03-01 01:50 UTC).
MAIN_GROUP = "counter-main"
MAIN_TOPICS = "chat,alerts,search,support,reviews,chat"
MAIN_PROTOCOL = "SASL_PLAINTEXT"
MAIN_STOPPED_MS = 1_709_257_800_000
# Catch-up defaults: start time (02:00 UTC) and maximum records per partition per batch.
CATCH_UP_STARTED_MS = 1_709_258_400_000
CATCH_UP_RECORDS = 100


def stream_word_count(
    spark: SparkSession,
    data_dir: str,
    topics: str = MAIN_TOPICS,
    output: str | None = None,
) -> DataFrame:
    """Run the end-to-end job on the subscribed topics, as the CLI does, and return the stored cells."""
    root = resolve_output_dir(spark, output, "store")
    CellStore.create(spark, root)
    argv = [
        MESSAGES.path(data_dir),
        topics,
        MAIN_PROTOCOL,
        MAIN_GROUP,
        "--store",
        root,
        "--skip-nulls",
    ]
    return (
        create_count_job(spark, parse_job_arguments(argv))
        .run()
        .select(cells.hex_cell_columns())
    )


def live_word_count(
    spark: SparkSession, data_dir: str, triggers: int = 3, output: str | None = None
) -> DataFrame:
    """Process all input with a two-second processing-time trigger, then sum the stored counts per word."""
    root = resolve_output_dir(spark, output, "store")
    messages = replay_in_parts(spark, MESSAGES, data_dir, root, triggers)
    job = CountJob(
        messages,
        CellStore.create(spark, root),
        root,
        clock=trigger_time(),
        skip_nulls=True,
    )
    stored_counts = cells.decode_cells(job.run(every_ms=BATCH_MS))
    return stored_counts.groupBy("word").agg(
        F.sum("n").alias("total"), F.count("*").alias("stored_rows")
    )


def stream_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject a failure just after a write and restart the job; the counts match an uninterrupted run."""
    return cells.decode_cells(
        run_with_failure(
            _build_resumable_job(
                spark, data_dir, resolve_output_dir(spark, output, "store")
            )
        )
    )


def stream_resume_compacted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject a failure just after a write, compact the store while the job is down, and resume with a new job."""
    root = resolve_output_dir(spark, output, "store")
    remove_paths = Folder(spark, root).own_if_new()
    fail_after_write(_build_resumable_job(spark, data_dir, root), trigger_id=1)
    store_upkeep.compact(CellStore.open(spark, root), remove_paths)
    return cells.decode_cells(_build_resumable_job(spark, data_dir, root).run())


def stream_self_compacting(
    spark: SparkSession,
    data_dir: str,
    compact_every: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Run the job with auto-compaction, injecting one failure between a compaction and its checkpoint."""
    job = _build_resumable_job(
        spark, data_dir, resolve_output_dir(spark, output, "store"), compact_every
    )
    fail_after_write(job, trigger_id=compact_every - 1)
    return cells.decode_cells(job.run())


def backlog_catch_up(
    spark: SparkSession,
    data_dir: str,
    started_ms: int = CATCH_UP_STARTED_MS,
    per_partition: int = CATCH_UP_RECORDS,
    output: str | None = None,
) -> DataFrame:
    """Process a backlog in rate-limited batches, store the counts, and report the lag after each batch."""
    messages = MESSAGES.read(spark, data_dir)
    store = CellStore.create(spark, resolve_output_dir(spark, output, "store"))
    scheduled = backlog.schedule(messages, started_ms, per_partition)
    store_upkeep.merge_counts(
        store, backlog.count_scheduled_words(messages, scheduled), in_bulk=True
    )
    batches = backlog.with_stored_sizes(
        backlog.compute_batch_progress(scheduled), store.cells()
    )
    return batches.select(
        "batch_time_ms", "n_records", "n_words", "n_cells", "max_wait_ms", "backlog"
    )


def backlog_offset_ranges(
    spark: SparkSession,
    data_dir: str,
    topics: str = MAIN_TOPICS,
    started_ms: int = CATCH_UP_STARTED_MS,
    per_partition: int = CATCH_UP_RECORDS,
) -> DataFrame:
    """Return the offset range and remaining backlog for each rate-limited batch and subscribed partition."""
    scheduled = backlog.schedule(
        words.subscribe(MESSAGES.read(spark, data_dir), topics),
        started_ms,
        per_partition,
    )
    progress = backlog.compute_batch_progress(scheduled, *PARTITION_KEY)
    return progress.select(
        "batch_time_ms",
        *PARTITION_KEY,
        "from_offset",
        "last_offset",
        "n_records",
        "backlog",
    )


def group_resume_word_count(
    spark: SparkSession,
    data_dir: str,
    group_name: str = MAIN_GROUP,
    stopped_ms: int = MAIN_STOPPED_MS,
    downtime_ms: int = TEN_MINUTES_MS,
    output: str | None = None,
) -> DataFrame:
    """Resume a consumer group from its committed offsets after downtime; its backlog forms the first batch."""
    root = resolve_output_dir(spark, output, "store")
    job = ResumedGroupJob(
        replay(spark, MESSAGES, data_dir),
        CONSUMER_GROUPS.read(spark, data_dir),
        OFFSET_COMMITS.read(spark, data_dir),
        CellStore.create(spark, root),
        root,
        group_name=group_name,
        stopped_ms=stopped_ms,
        restarted_ms=stopped_ms + downtime_ms,
    )
    return cells.decode_cells(job.run())


def live_group_positions(
    spark: SparkSession,
    data_dir: str,
    group_name: str = MAIN_GROUP,
    started_ms: int = MAIN_STOPPED_MS,
    first_run_ms: int = 3 * TEN_MINUTES_MS,
    output: str | None = None,
) -> DataFrame:
    """Run the live job from a group's committed offsets, rerun it from its own, and report what each run read."""
    root = resolve_output_dir(spark, output, "store")
    CellStore.create(spark, root)
    group_filter = F.col("group_name") == group_name
    commits = OFFSET_COMMITS.read(spark, data_dir).filter(
        group_filter & (F.unix_millis("committed_at") < started_ms)
    )
    OffsetTable(spark, f"{root}/positions").load(commits)

    group = CONSUMER_GROUPS.read(spark, data_dir).filter(group_filter).first()
    argv = [
        "--store",
        root,
        "--positions",
        f"{root}/positions",
        "--skip-nulls",
        f"--started-ms={started_ms}",
    ]
    positional_args = [
        "--",
        MESSAGES.path(data_dir),
        (group and group.topic_list) or "",
        MAIN_PROTOCOL,
        group_name,
    ]
    reports = []
    for run_no, stop_args in enumerate(
        [[f"--stopped-ms={started_ms + first_run_ms}"], []], start=1
    ):
        job = create_count_job(
            spark, parse_job_arguments([*argv, *stop_args, *positional_args])
        )
        stored = job.run()
        reports.append(
            materialize(
                job.report().select(F.lit(run_no).alias("run_no"), "*"), "report"
            )
        )

    report = reports[0].union(reports[1])
    n_read = report.agg(F.sum("n_words")).first()[0]
    n_stored = cells.decode_cells(stored).agg(F.sum("n")).first()[0]
    if (n_stored or 0) < (n_read or 0):
        raise RuntimeError(
            f"the runs read {n_read} words, but the store holds {n_stored}"
        )
    return report


def batch_heartbeat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit a heartbeat for every micro-batch, including empty ones, to distinguish an idle job from a hung one."""
    root = resolve_output_dir(spark, output, "store")
    return HeartbeatJob(
        replay(spark, MESSAGES, data_dir), CellStore.create(spark, root), root
    ).run()


def group_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the subscriptions of all consumer groups in a single job, with separate counts per group."""
    groups = CONSUMER_GROUPS.read(spark, data_dir)
    job = create_multi_group_count_job(
        replay(spark, MESSAGES, data_dir),
        groups,
        resolve_output_dir(spark, output, "store"),
    )
    return cells.decode_cells(job.run(), "group_name")


def batch_preview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Preview the first ten words of each micro-batch in a deterministic order."""
    return PreviewJob(
        replay(spark, MESSAGES, data_dir), resolve_output_dir(spark, output, "preview")
    ).run()


def backfill_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute word counts from archived messages and upsert them into the existing store."""
    store = CellStore.create(spark, resolve_output_dir(spark, output, "store"))
    store.put_once(CELL_WRITES.name, CELL_WRITES.read(spark, data_dir))
    messages = MESSAGES.read(spark, data_dir)
    store_upkeep.merge_counts(
        store, words.batch_counts(messages), Span.touched(messages, batch_time())
    )
    return store.cells().select(cells.hex_cell_columns())


def text_line_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the words in newline-delimited documents and write the result to a table."""
    return write_table(
        words.count_text_words(DOCUMENTS.read(spark, data_dir)),
        resolve_output_dir(spark, output, "counts"),
    )


def topic_subscribe(
    spark: SparkSession, data_dir: str, topics: str = MAIN_TOPICS
) -> DataFrame:
    """Return the record key of each message in the comma-separated `topics`; the filter is pushed down to the scan."""
    return words.subscribe(MESSAGES.read(spark, data_dir), topics).select(*RECORD_KEY)


def record_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode keys and values to text, flagging those that contain malformed bytes."""
    return words.decode_records(MESSAGES.read(spark, data_dir))


def value_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the decoded value of each message, dropping its key and metadata."""
    return words.lines(MESSAGES.read(spark, data_dir))


def micro_batch(
    spark: SparkSession, data_dir: str, interval_ms: int = BATCH_MS
) -> DataFrame:
    """Assign each message to a micro-batch, identified by the end time of its interval."""
    return MESSAGES.read(spark, data_dir).select(
        *RECORD_KEY, batch_time(interval_ms=interval_ms)
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize messages exactly as the word count job does, returning each word with its position."""
    return words.explode_words_with_position(MESSAGES.read(spark, data_dir))


def pair_with_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a `(word, 1)` row for each occurrence, as in the map step of word count."""
    return words.words(MESSAGES.read(spark, data_dir)).withColumn("n", F.lit(1))


def word_count(
    spark: SparkSession, data_dir: str, interval_ms: int = BATCH_MS
) -> DataFrame:
    """Count the occurrences of each word per batch."""
    return words.batch_counts(MESSAGES.read(spark, data_dir), interval_ms)


def batch_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch counts with their store row keys."""
    return cells.with_row_key(word_count(spark, data_dir))


def cell_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the batch counts as cells, with their bytes rendered as hex."""
    return cells.encode_cells(word_count(spark, data_dir)).select(
        cells.hex_cell_columns()
    )


def cell_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bulk-load the batch counts into the store's base and read the cells back."""
    return (
        _build_count_store(spark, data_dir, output)
        .cells()
        .select(cells.hex_cell_columns())
    )


def skip_empty(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the row keys written by a bulk load: one per batch, skipping batches with no words."""
    return (
        _build_count_store(spark, data_dir, output)
        .writes()
        .select("row_key")
        .distinct()
    )


def batch_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each micro-batch's counts to the store and return them as typed rows."""
    root = resolve_output_dir(spark, output, "store")
    job = CountJob(
        replay(spark, MESSAGES, data_dir),
        CellStore.create(spark, root),
        root,
        skip_nulls=True,
        show=None,
    )
    job.run()
    return job.store.counts()


def _build_resumable_job(
    spark: SparkSession, data_dir: str, root: str, compact_every: int | None = None
) -> CountJob:
    messages = replay_in_parts(spark, MESSAGES, data_dir, root, TRIGGERS_FOR_FAILURE)
    store = CellStore.create(spark, root)
    return CountJob(
        messages, store, root, skip_nulls=True, show=None, compact_every=compact_every
    )


def _build_count_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> CellStore:
    store = CellStore.create(spark, resolve_output_dir(spark, output, "store"))
    store_upkeep.merge_counts(store, word_count(spark, data_dir), in_bulk=True)
    return store
