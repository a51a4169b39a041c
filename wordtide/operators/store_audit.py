"""Audits of the store's write log: malformed cells, overwrites, latency, gaps and changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.cell_bytes import (
    COUNTS_FAMILY,
    parse_batch_time,
    decode_count,
    is_batch_row_key,
)
from wordtide.functions.clock import (
    BATCH_MS,
    HOUR_MS,
    MINUTE_MS,
    integer_divide,
    round_down,
    round_up,
)
from wordtide.functions.text import is_malformed
from wordtide.operators.cells import filter_batch_writes, write_order
from wordtide.operators.ordered import with_previous_row
from wordtide.sources.tables import CELL_KEY


def with_invalid_reason(cells: DataFrame) -> DataFrame:
    """Add a `reason` column naming the first count-cell format check that fails, or null for a valid cell."""
    row_key = F.col("row_key")
    value = F.col("cell_value")
    reason = (
        F.when(F.col("column_family") != COUNTS_FAMILY, "family")
        .when(~is_batch_row_key(row_key), "row_key")
        .when(parse_batch_time(row_key) % BATCH_MS != 0, "off_interval")
        .when(is_malformed(F.col("qualifier")), "qualifier")
        .when(F.octet_length(value) != 4, "value_length")
        .when(decode_count(value) <= 0, "not_positive")
    )
    return cells.withColumn("reason", reason)


def reconcile(recounted: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare recomputed and stored counts, reporting matching, mismatched, missing and extra words per batch."""
    expected = F.col("recounted")
    actual = F.col("stored")
    joined = recounted.withColumnRenamed("n", "recounted").join(
        stored.withColumnRenamed("n", "stored"), ["batch_time_ms", "word"], "full"
    )
    return joined.groupBy("batch_time_ms").agg(
        F.count_if(expected == actual).alias("n_equal"),
        F.count_if(expected != actual).alias("n_different"),
        F.count_if(actual.isNull()).alias("n_missing"),
        F.count_if(expected.isNull()).alias("n_extra"),
        F.sum(F.coalesce(expected, F.lit(0)) - F.coalesce(actual, F.lit(0))).alias(
            "net_difference"
        ),
    )


def find_store_gaps(counts: DataFrame) -> DataFrame:
    """Find gaps in the batch sequence, with the total word count of the first batch after each gap."""
    batch_time = F.col("batch_time_ms")
    batches = counts.groupBy(batch_time).agg(F.sum("n").alias("next_total"))
    with_previous = with_previous_row(
        batches, [], ["batch_time_ms"], round_down(batch_time, HOUR_MS)
    )
    previous_time = F.col("previous.batch_time_ms")
    n_missing = (
        integer_divide(
            round_up(batch_time, BATCH_MS) - round_down(previous_time, BATCH_MS),
            BATCH_MS,
        )
        - 1
    )
    return with_previous.select(
        previous_time.alias("previous_ms"),
        batch_time.alias("next_ms"),
        n_missing.alias("missing_batches"),
        "next_total",
    ).filter(F.col("missing_batches") > 0)


def find_overwritten_cells(writes: DataFrame) -> DataFrame:
    """Find cells written more than once and report how their counts changed.

    Writes are pre-aggregated by cell and value to reduce skew from hot cells.
    """
    version = F.struct("written_at", "write_id", "cell_value")
    per_value = (
        writes.distinct()
        .groupBy(*CELL_KEY, "cell_value")
        .agg(
            F.count("*").alias("n_writes"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
    )
    per_cell = per_value.groupBy(*CELL_KEY).agg(
        F.sum("n_writes").alias("n_writes"),
        F.count("*").alias("n_values"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    first_n = decode_count(F.col("first.cell_value"))
    current_n = decode_count(F.col("last.cell_value"))
    return per_cell.filter(F.col("n_writes") > 1).select(
        "row_key",
        "column_family",
        F.hex("qualifier").alias("qualifier_hex"),
        "n_writes",
        "n_values",
        first_n.alias("first_n"),
        current_n.alias("current_n"),
        (current_n - first_n).alias("net_change"),
        (F.unix_millis("last.written_at") - F.unix_millis("first.written_at")).alias(
            "span_ms"
        ),
    )


def compute_write_latency(writes: DataFrame) -> DataFrame:
    """Compute exact per-minute percentiles of the latency from batch time to each cell's first write."""
    latency = F.col("latency_ms")
    minute = round_up(F.col("batch_time_ms"), MINUTE_MS).alias("minute_end_ms")
    first_write_ms = F.min(F.unix_millis("written_at")).alias("at")
    cells = (
        filter_batch_writes(writes)
        .groupBy("batch_time_ms", "qualifier")
        .agg(first_write_ms)
    )
    histogram = cells.groupBy(
        "batch_time_ms", (F.col("at") - F.col("batch_time_ms")).alias("latency_ms")
    ).count()

    # The window processes one row per batch and distinct latency, regardless of the number of cells.
    minute_window = Window.partitionBy("minute_end_ms")
    cumulative = histogram.withColumn("minute_end_ms", minute).withColumns(
        {
            "at_most": F.sum("count").over(minute_window.orderBy(latency)),
            "all": F.sum("count").over(minute_window),
        }
    )
    percentiles = [
        F.min(F.when(100 * F.col("at_most") >= percent * F.col("all"), latency)).alias(
            f"p{percent}_ms"
        )
        for percent in (50, 99)
    ]
    return cumulative.groupBy("minute_end_ms").agg(
        F.count_distinct("batch_time_ms").alias("n_batches"),
        F.sum("count").alias("n_cells"),
        *percentiles,
        F.max(latency).alias("max_ms"),
        F.count_distinct(F.when(latency > BATCH_MS, F.col("batch_time_ms"))).alias(
            "slow_batches"
        ),
    )


def get_changes_since(writes: DataFrame, since_ms: int) -> DataFrame:
    """Return the cells inserted or changed after `since_ms`, with their old and new values."""
    as_of_order = F.when(F.unix_millis("written_at") <= since_ms, write_order())
    values = writes.groupBy(*CELL_KEY).agg(
        F.max_by("cell_value", as_of_order).alias("old_value"),
        F.max_by("cell_value", write_order()).alias("new_value"),
    )
    change_type = F.when(F.col("old_value").isNull(), "insert").otherwise("update")
    return values.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).withColumn(
        "change_type", change_type
    )
