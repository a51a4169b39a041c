"""Process a backlog in rate-limited batches that each read a bounded number of records per partition.

A record's batch follows from the records before it, so it is computed without simulating batches in sequence.
Each batch has one slot per record it may read. A record gets the slot after its predecessor's or the first
slot of the batch in which it is due, whichever is later. In closed form, that is its rank in the partition
plus a running maximum. Both are computed in blocks, so a skewed partition is spread over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.cell_bytes import parse_batch_time
from wordtide.functions.clock import BATCH_MS, HOUR_MS, integer_divide, round_down
from wordtide.operators.cells import decode_cells
from wordtide.operators.log import arrival_ms, offset_block
from wordtide.operators.ordered import with_running_aggregates
from wordtide.operators.words import count_words
from wordtide.sources.tables import PARTITION_KEY, RECORD_KEY
from wordtide.store.workspace import materialize


def schedule(messages: DataFrame, started_ms: int, max_per_partition: int) -> DataFrame:
    """Return deduplicated records with `arrival_ms`, `due_ms` (the first batch after arrival) and assigned `batch_time_ms`.

    Batches run every two seconds after `started_ms`. Each reads a partition's unread records in offset
    order, stopping after `max_per_partition` records or before the first that is not yet due.
    """
    if max_per_partition < 1:
        raise ValueError("a batch must be allowed to take a record")
    due_batch = F.greatest(
        integer_divide(F.col("arrival_ms") - started_ms, BATCH_MS) + 1, F.lit(1)
    )
    window_args = PARTITION_KEY, ["msg_offset"], offset_block()
    records = messages.select(*RECORD_KEY, arrival_ms()).distinct()
    ranked = materialize(
        with_running_aggregates(records, *window_args, rank=(F.sum, F.lit(1))), "ranked"
    )
    assigned = with_running_aggregates(
        ranked,
        *window_args,
        unused_places=(F.max, due_batch * max_per_partition - F.col("rank"))
    )
    batch = integer_divide(F.col("rank") + F.col("unused_places"), max_per_partition)
    time_cols = (due_batch * BATCH_MS + started_ms).alias("due_ms"), (
        batch * BATCH_MS + started_ms
    ).alias("batch_time_ms")
    return materialize(
        assigned.select(*RECORD_KEY, "arrival_ms", *time_cols), "schedule"
    )


def count_scheduled_words(messages: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Return `(batch_time_ms, word, n)` for the batches assigned by `schedule`. Message values are shuffled once."""
    values = messages.select(*RECORD_KEY, "msg_value").dropDuplicates(list(RECORD_KEY))
    return count_words(values.join(scheduled, list(RECORD_KEY)), "batch_time_ms")


def compute_batch_progress(scheduled: DataFrame, *group_cols: str) -> DataFrame:
    """Return the records read, maximum wait and remaining backlog per non-empty batch and `group_cols`.

    `backlog` counts the records that are due by that batch but still unread. `from_offset` and `last_offset` are
    meaningful only if `group_cols` includes the partition key.
    """
    batch_time = F.col("batch_time_ms")
    is_consumed = F.col("is_taken")
    exploded = scheduled.withColumn("is_taken", F.explode(F.lit([True, False])))
    events = exploded.withColumn(
        "batch_time_ms", F.when(is_consumed, batch_time).otherwise(F.col("due_ms"))
    )
    batches = events.groupBy(*group_cols, "batch_time_ms").agg(
        F.count_if(is_consumed).alias("n_records"),
        F.count_if(~is_consumed).alias("n_due"),
        F.min(F.when(is_consumed, F.col("msg_offset"))).alias("from_offset"),
        F.max(F.when(is_consumed, F.col("msg_offset"))).alias("last_offset"),
        F.max(F.when(is_consumed, batch_time - F.col("arrival_ms"))).alias(
            "max_wait_ms"
        ),
    )
    hour = round_down(batch_time, HOUR_MS)
    delta = F.col("n_due") - F.col("n_records")
    progress = with_running_aggregates(
        materialize(batches, "batches"),
        group_cols,
        ["batch_time_ms"],
        hour,
        backlog=(F.sum, delta),
    )
    return progress.filter(F.col("n_records") > 0).drop("n_due")


def with_stored_sizes(batches: DataFrame, cells: DataFrame) -> DataFrame:
    """Add `n_words` and `n_cells` from each batch's stored row, or 0 if it has none."""
    grouped = decode_cells(cells).groupBy(
        parse_batch_time(F.col("row_key")).alias("batch_time_ms")
    )
    sizes = grouped.agg(F.sum("n").alias("n_words"), F.count("*").alias("n_cells"))
    return batches.join(sizes, "batch_time_ms", "left").fillna(
        0, ["n_words", "n_cells"]
    )
