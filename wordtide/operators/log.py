"""Record-level operators on the message log: offset ranges, gaps, partition load, validation and retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE_MS, batch_time, round_down
from wordtide.functions.text import byte_length, is_malformed
from wordtide.operators.ordered import with_running_aggregates, with_previous_row
from wordtide.operators.words import words
from wordtide.sources.tables import PARTITION_KEY, RECORD_KEY
from wordtide.store.workspace import materialize, estimate_text_partitions

OFFSETS_PER_BLOCK = 2**18


def offset_block() -> Column:
    """Bucket a partition's offsets into contiguous blocks small enough to sort in one task."""
    return round_down(F.col("msg_offset"), OFFSETS_PER_BLOCK)


def arrival_ms() -> Column:
    return F.unix_millis("arrival_time").alias("arrival_ms")


def records(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate deliveries to one row per record, with the record key and the given columns.

    Redeliveries are identical in every column, so only the requested columns need to be shuffled.
    """
    return messages.select(*RECORD_KEY, *columns).distinct()


def compute_batch_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the offset range that each batch reads from each partition; `until_offset` is exclusive."""
    record_sizes = records(
        messages, batch_time(), byte_length(F.col("msg_value")).alias("value_bytes")
    )
    return record_sizes.groupBy("batch_time_ms", *PARTITION_KEY).agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        F.count("*").alias("n_records"),
        F.sum("value_bytes").alias("value_bytes"),
    )


def find_offset_gaps(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between records, and flag those in compacted topics.

    A single pass over the offset blocks keeps only the records that start or end a contiguous run.
    """
    offset = F.col("msg_offset")
    block_window = Window.partitionBy(*PARTITION_KEY, offset_block()).orderBy(
        "msg_offset"
    )
    flagged = records(messages, arrival_ms()).withColumns(
        {
            "opens": ~F.lag(offset).over(block_window).eqNullSafe(offset - 1),
            "closes": ~F.lead(offset).over(block_window).eqNullSafe(offset + 1),
        }
    )
    run_boundaries = materialize(
        flagged.filter(F.col("opens") | F.col("closes")), "run_ends"
    )
    with_previous = with_previous_row(
        run_boundaries, PARTITION_KEY, ["msg_offset"], offset_block(), "arrival_ms"
    )
    n_missing = offset - F.col("previous.msg_offset") - 1
    return (
        with_previous.filter(F.col("opens") & (n_missing > 0))
        .join(topics, "topic", "left")
        .select(
            *PARTITION_KEY,
            (F.col("previous.msg_offset") + 1).alias("first_missing"),
            (F.col("msg_offset") - 1).alias("last_missing"),
            n_missing.alias("n_missing"),
            F.col("previous.arrival_ms").alias("previous_arrival_ms"),
            F.col("arrival_ms").alias("next_arrival_ms"),
            F.col("cleanup_policy").eqNullSafe("compact").alias("compacted"),
        )
    )


def offsets_for_times(messages: DataFrame, step_ms: int = MINUTE_MS) -> DataFrame:
    """Return each partition's starting offset for a replay from each time step that has arrivals.

    Offsets are not necessarily monotonic in arrival time, so the start is the minimum offset that arrived in
    or after the step. A partition with no such arrivals starts at its end offset.
    """
    step_start = round_down(F.unix_millis("arrival_time"), step_ms).alias("mark_ms")
    bucketed = records(messages, step_start)
    ranked = with_running_aggregates(
        bucketed,
        PARTITION_KEY,
        ["msg_offset"],
        offset_block(),
        descending=True,
        to_read=(F.sum, F.lit(1)),
    )
    per_step = ranked.groupBy(*PARTITION_KEY, "mark_ms").agg(
        F.min("msg_offset").alias("start_offset"),
        F.max("to_read").alias("records_to_read"),
        F.max("msg_offset").alias("last_offset"),
    )
    step_offsets = materialize(per_step, "steps")
    end_offsets = (
        step_offsets.groupBy(*PARTITION_KEY)
        .agg(
            (F.max("last_offset") + 1).alias("start_offset"),
            F.lit(0).alias("records_to_read"),
        )
        .withColumn(
            "mark_ms", F.explode(step_offsets.agg(F.collect_set("mark_ms")).scalar())
        )
    )
    # At most two rows per partition and step; the default range frame includes both rows with the same `mark_ms`.
    reverse_time_window = Window.partitionBy(*PARTITION_KEY).orderBy(F.desc("mark_ms"))
    return (
        step_offsets.drop("last_offset")
        .unionByName(end_offsets)
        .select(
            "mark_ms",
            *PARTITION_KEY,
            F.min("start_offset").over(reverse_time_window).alias("start_offset"),
            F.max("records_to_read").over(reverse_time_window).alias("records_to_read"),
        )
        .distinct()
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute each partition's size, load relative to the topic mean, peak batch size and top sender."""
    record_sizes = records(
        messages,
        batch_time(),
        "msg_key",
        byte_length(F.col("msg_value")).alias("value_bytes"),
    )
    partition_cols = [F.col(name) for name in PARTITION_KEY]
    subtotals = record_sizes.groupingSets(
        [[*partition_cols, "batch_time_ms"], [*partition_cols, "msg_key"]],
        *partition_cols,
        "batch_time_ms",
        "msg_key",
    ).agg(F.count("*").alias("n"), F.sum("value_bytes").alias("value_bytes"))

    is_batch_total = F.col("batch_time_ms").isNotNull()
    is_key_total = F.col("msg_key").isNotNull()
    partition_stats = subtotals.groupBy(*PARTITION_KEY).agg(
        F.sum(F.when(is_batch_total, F.col("n"))).alias("n_records"),
        F.sum(F.when(is_batch_total, F.col("value_bytes"))).alias("value_bytes"),
        F.max(F.when(is_batch_total, F.col("n"))).alias("peak_batch_records"),
        F.min(
            F.when(is_key_total, F.struct((-F.col("n")).alias("negated"), "msg_key"))
        ).alias("top"),
    )
    return partition_stats.select(
        *PARTITION_KEY,
        "n_records",
        "value_bytes",
        (
            F.col("n_records") / F.avg("n_records").over(Window.partitionBy("topic"))
        ).alias("load_ratio"),
        "peak_batch_records",
        F.hex("top.msg_key").alias("top_key_hex"),
        F.coalesce(-F.col("top.negated"), F.lit(0)).alias("top_key_records"),
    )


def with_status(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Add `status`: the first validation error that would prevent or corrupt a message's word count, or 'ok'."""
    status = (
        F.when(F.col("listed").isNull(), "unknown_topic")
        .when(F.col("msg_value").isNull(), "null_value")
        .when(is_malformed(F.col("msg_value")), "malformed_value")
        .when(is_malformed(F.col("msg_key")), "malformed_key")
        .otherwise("ok")
    )
    known_topics = topics.select("topic", F.lit(True).alias("listed"))
    return messages.join(known_topics, "topic", "left").select(
        *messages.columns, status.alias("status")
    )


def apply_cleanup(
    messages: DataFrame, topics: DataFrame, now_ms: int | None = None
) -> DataFrame:
    """Return the deduplicated records retained by each topic's cleanup policy.

    'compact' keeps the latest record per key unless it is a tombstone; 'delete' keeps records within the
    retention period; any other policy keeps everything. `now_ms` defaults to the latest arrival time.
    """
    now = (
        messages.agg(F.max(arrival_ms())).scalar() if now_ms is None else F.lit(now_ms)
    )
    policy = F.col("cleanup_policy")
    retention = F.col("retention_ms")
    is_compacted = policy.eqNullSafe("compact")
    is_expired = (
        (policy == "delete")
        & (retention >= 0)
        & (now - F.unix_millis("arrival_time") > retention)
    )
    candidates = messages.join(topics, "topic", "left").filter(
        ~is_expired.eqNullSafe(True) & ~(is_compacted & F.col("msg_key").isNull())
    )
    # Deduplicate by key in compacted topics and by offset elsewhere, so one aggregation handles both.
    latest_records = candidates.groupBy(
        *PARTITION_KEY,
        F.when(is_compacted, F.col("msg_key")).alias("compacted_key"),
        F.when(~is_compacted, F.col("msg_offset")).alias("plain_offset"),
    ).agg(F.max_by(F.struct(*messages.columns), "msg_offset").alias("record"))
    return latest_records.filter(
        F.col("compacted_key").isNull() | F.col("record.msg_value").isNotNull()
    ).select("record.*")


def count_deduplicated_words(messages: DataFrame) -> DataFrame:
    """Count words per batch over deduplicated messages (`n`) and over all deliveries (`n_raw`).

    Records in a partition with the same key, value and record time are treated as producer retries, and only
    the first attempt is counted. A record without a record time cannot be matched, so it is treated as unique.
    Each message is tokenized once per batch that it arrived in, and weighted for both counts.
    """
    fallback_offset = F.when(F.col("record_time").isNull(), F.col("msg_offset"))
    dedup_keys = [*PARTITION_KEY, "msg_key", "msg_value", "record_time", "own_offset"]
    attempts = (
        messages.withColumn("own_offset", fallback_offset)
        .groupBy(*dedup_keys, batch_time())
        .agg(
            F.min("msg_offset").alias("first_offset"), F.count("*").alias("deliveries")
        )
    )
    is_first = F.col("first_offset") == F.min("first_offset").over(
        Window.partitionBy(*dedup_keys)
    )
    return (
        words(
            attempts.withColumn("is_first", is_first),
            "batch_time_ms",
            "is_first",
            "deliveries",
        )
        .groupBy("batch_time_ms", "word")
        .agg(F.count_if("is_first").alias("n"), F.sum("deliveries").alias("n_raw"))
    )


def word_postings(messages: DataFrame) -> DataFrame:
    """Build a posting list per batch and word: the matching records and their term frequencies, in log order.

    Each list has one entry per matching record in a single batch, the finest split that the layout allows.
    """
    num_partitions = max(
        estimate_text_partitions(messages),
        messages.sparkSession.sparkContext.defaultParallelism,
    )
    # Partition by record key so that deduplication and per-record counts need no further shuffle.
    partitioned = messages.select(*RECORD_KEY, batch_time(), "msg_value").repartition(
        num_partitions, *RECORD_KEY
    )
    deduplicated = partitioned.dropDuplicates(list(RECORD_KEY))
    per_record = (
        words(deduplicated, *RECORD_KEY, "batch_time_ms")
        .groupBy(*RECORD_KEY, "batch_time_ms", "word")
        .count()
    )
    return (
        per_record.repartition(num_partitions, "batch_time_ms", "word")
        .groupBy("batch_time_ms", "word")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*RECORD_KEY, F.col("count").alias("n")))
            ).alias("postings"),
            F.sum("count").alias("total"),
        )
    )
