"""Convert between word counts and cells: encode, resolve overwrites, decode, scan and collect into wide rows."""

from collections.abc import Iterable, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wordtide.functions.cell_bytes import (
    COUNTS_FAMILY,
    parse_batch_time,
    decode_count,
    encode_count,
    is_batch_row_key,
    make_row_key,
)
from wordtide.functions.clock import round_up
from wordtide.functions.text import is_malformed
from wordtide.operators.ordered import with_running_aggregates
from wordtide.sources.tables import CELL_KEY
from wordtide.store.workspace import leading, materialize, get_target_partition_bytes

SALT_BUCKETS = 16
# Approximate size of a cell in a shuffle.
CELL_BYTES = 100


class KeyRange(NamedTuple):
    """Row keys from `start` (inclusive) to `stop` (exclusive), in byte order. None means unbounded."""

    start: str | None = None
    stop: str | None = None

    def select(self, writes: DataFrame) -> DataFrame:
        """Filter writes to this range, using predicates that can be pushed down to Parquet statistics."""
        from_start = (
            writes
            if self.start is None
            else writes.filter(F.col("row_key") >= self.start)
        )
        return (
            from_start
            if self.stop is None
            else from_start.filter(F.col("row_key") < self.stop)
        )

    def meets(self, min_key: str, max_key: str) -> bool:
        return (self.start is None or self.start <= max_key) and (
            self.stop is None or min_key < self.stop
        )

    def ending_with(self, key: str, reverse: bool) -> "KeyRange":
        """Return the range covered by a scan that ends at `key`, inclusive."""
        return KeyRange(key, self.stop) if reverse else KeyRange(self.start, key + "\0")


ALL_KEYS = KeyRange()


def write_order() -> Column:
    """Return the last-write-wins sort key for a cell's writes: write time, then write id."""
    return F.struct("written_at", "write_id")


def next_write_time(written_at: Column) -> Column:
    """Return the later of the current time and 1 ms after the write being replaced. Null means no previous write."""
    return F.timestamp_millis(
        F.greatest(F.unix_millis(F.current_timestamp()), F.unix_millis(written_at) + 1)
    )


def with_row_key(counts: DataFrame) -> DataFrame:
    """Replace `batch_time_ms` with the `row_key` under which the batch is stored."""
    keyed = counts.withColumn("batch_time_ms", make_row_key(F.col("batch_time_ms")))
    return keyed.withColumnRenamed("batch_time_ms", "row_key")


def encode_cells(counts: DataFrame, family: str = COUNTS_FAMILY) -> DataFrame:
    """Encode `(batch_time_ms, word, n)` as cells. Any other columns are passed through."""
    cell_cols = {
        "column_family": F.lit(family),
        "qualifier": F.col("word").cast("binary"),
        "cell_value": encode_count(F.col("n")),
    }
    return with_row_key(counts).withColumns(cell_cols).drop("word", "n")


def decode_cells(cells: DataFrame, *extra_cols: str) -> DataFrame:
    """Decode cells produced by `encode_cells` into `(row_key, word, n)`."""
    word = F.col("qualifier").cast("string").alias("word")
    return cells.select(
        *extra_cols, "row_key", word, decode_count(F.col("cell_value")).alias("n")
    )


def hex_cell_columns() -> list[Column]:
    """Return a cell's columns with binary values as upper-case hex, so malformed bytes display losslessly."""
    return [
        F.col("row_key"),
        F.col("column_family"),
        F.hex("qualifier").alias("qualifier_hex"),
        F.hex("cell_value").alias("value_hex"),
    ]


def current_cells(writes: DataFrame, key: Sequence[str] = CELL_KEY) -> DataFrame:
    """Return the latest write for each cell. Partial aggregation deduplicates within each task before the shuffle."""
    latest = F.max(F.struct("written_at", "write_id", "cell_value")).alias("latest")
    return writes.groupBy(*key).agg(latest).select(*key, "latest.*")


def filter_batch_writes(writes: DataFrame) -> DataFrame:
    """Keep writes to the counts family that have a well-formed row key, and add their `batch_time_ms`."""
    row_key = F.col("row_key")
    is_batch_write = (F.col("column_family") == COUNTS_FAMILY) & is_batch_row_key(
        row_key
    )
    return writes.filter(is_batch_write).withColumn(
        "batch_time_ms", parse_batch_time(row_key)
    )


def get_latest_count_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each batch and word; `n` is null if its value is not a positive count.

    The write order is packed into one number so Spark can use hash aggregation; a struct would force a sort.
    """
    order = F.unix_micros("written_at").cast("decimal(18,0)") * F.lit(
        Decimal(2**64)
    ) + F.col("write_id")
    latest = (
        _decode_word_writes(writes)
        .withColumn("order", order)
        .groupBy("batch_time_ms", "word")
        .agg(
            F.max("written_at").alias("written_at"),
            F.max_by("write_id", "order").alias("write_id"),
            F.max_by("n", "order").alias("n"),
        )
    )
    return latest.withColumn("n", F.when(F.col("n") > 0, F.col("n")))


def counts_from_writes(writes: DataFrame) -> DataFrame:
    """Return `(batch_time_ms, word, n)` for every current cell that holds a valid count.

    A cell whose latest value is invalid is dropped, even if an earlier value was valid.
    """
    return (
        get_latest_count_writes(writes)
        .filter(F.col("n").isNotNull())
        .select("batch_time_ms", "word", "n")
    )


def counts_from_cells(cells: DataFrame) -> DataFrame:
    """Like `counts_from_writes`, but for cells that are already deduplicated, so no shuffle is needed."""
    return (
        _decode_word_writes(cells)
        .filter(F.col("n") > 0)
        .select("batch_time_ms", "word", "n")
    )


def period_counts(counts: DataFrame, period_ms: int, end_col: str) -> DataFrame:
    """Sum batch counts per word and period, with the period's end time in `end_col`."""
    return counts.groupBy(
        round_up(F.col("batch_time_ms"), period_ms).alias(end_col), "word"
    ).agg(F.sum("n").alias("n"))


def narrow_key_range(
    key_range: KeyRange, probes: Iterable[DataFrame], limit: int, reverse: bool = False
) -> KeyRange:
    """Return a subrange that still contains the range's first `limit` rows, reading as few probes as possible.

    Probes are arbitrary subsets of the writes, ideally most promising first: if one has `limit` rows, so does the full set.
    """
    for probe in probes:
        summary = _summarize_first_rows(key_range.select(probe), limit, reverse)
        if summary.n_rows == limit:
            return (
                key_range.ending_with(summary.last_key, reverse) if limit else key_range
            )
    return key_range


def scan(
    writes: DataFrame, limit: int, key_range: KeyRange = ALL_KEYS, reverse: bool = False
) -> DataFrame:
    """Return the current cells of the first `limit` rows in a range (the last if `reverse`), numbered and decoded.

    The last key is computed first and pushed down as a file filter. A row can be as wide as a batch's vocabulary;
    if one is too large for a single task, cells are range-partitioned evenly and numbered in parallel.
    """
    summary = _summarize_first_rows(key_range.select(writes), limit, reverse)
    order_cols = ["column_family", "qualifier"]
    cells = current_cells(
        key_range.ending_with(summary.last_key, reverse).select(writes)
        if summary.n_rows
        else writes.limit(0)
    )
    if (
        summary.n_rows
        and summary.most_writes * CELL_BYTES
        > get_target_partition_bytes(writes.sparkSession)
    ):
        partitioned = materialize(
            cells.repartitionByRange(*CELL_KEY).withColumn(
                "range", F.spark_partition_id()
            ),
            "scanned",
        )
        numbered = with_running_aggregates(
            partitioned, ["row_key"], order_cols, F.col("range"), pos=(F.sum, F.lit(1))
        )
    else:
        numbered = cells.withColumn(
            "pos",
            F.row_number().over(Window.partitionBy("row_key").orderBy(*order_cols)),
        )
    row_key, *other_cols = hex_cell_columns()
    return numbered.select(
        row_key,
        F.col("pos").cast("int"),
        *other_cols,
        F.try_validate_utf8(F.col("qualifier").cast("string")).alias("word"),
        decode_count(F.col("cell_value")).cast("int").alias("n"),
        F.unix_millis("written_at").alias("written_at_ms"),
    )


def scan_files(
    writes: DataFrame, limit: int, key_range: KeyRange = ALL_KEYS
) -> DataFrame:
    """Run `scan` on a write log read directly from its files, which may be in any order.

    The first files by name are probed for an upper bound on the scan. If the log is roughly time-ordered,
    as logs usually are, the remaining files are then pruned by their statistics.
    """
    file_names = sorted({file.rpartition("/")[2] for file in writes.inputFiles()})
    probes = (
        writes.filter(F.col("_metadata.file_name") <= first_files[-1])
        for first_files in leading(file_names)
    )
    return scan(writes, limit, narrow_key_range(key_range, probes, limit))


def to_wide_rows(counts: DataFrame) -> DataFrame:
    """Return one row per batch with all its `(word, n)` entries sorted by word.

    The result holds a batch's entire vocabulary in a single value. It is a view for readers that need
    wide rows; the store and all other jobs operate on cells, which have no such size limit.
    """
    wide_rows = counts.groupBy("batch_time_ms").agg(
        F.sort_array(F.collect_list(F.struct("word", "n"))).alias("word_counts"),
        F.count("*").alias("n_cells"),
        F.sum("n").alias("total"),
    )
    return with_row_key(wide_rows)


def with_salted_key(cells: DataFrame) -> DataFrame:
    """Add `bucket`, the first hex digit of the qualifier's MD5, and `salted_key`, the row key prefixed with it.

    The salt is deterministic, so any client can compute a word's bucket to find which key range to read.
    """
    bucket = F.conv(F.substring(F.md5("qualifier"), 1, 1), SALT_BUCKETS, 10).cast("int")
    salted_key = F.concat(
        F.lpad(F.col("bucket").cast("string"), 2, "0"), F.lit("-"), "row_key"
    )
    return cells.withColumn("bucket", bucket).withColumn("salted_key", salted_key)


def _decode_word_writes(writes: DataFrame) -> DataFrame:
    decoded_cols = {
        "word": F.col("qualifier").cast("string"),
        "n": decode_count(F.col("cell_value")),
    }
    return (
        filter_batch_writes(writes)
        .filter(~is_malformed(F.col("qualifier")))
        .withColumns(decoded_cols)
    )


def _summarize_first_rows(writes: DataFrame, limit: int, reverse: bool) -> Row:
    """Return `n_rows`, `last_key` and `most_writes` (maximum writes per row) for the first `limit` rows."""
    rows = (
        writes.groupBy("row_key")
        .count()
        .orderBy("row_key", ascending=not reverse)
        .limit(limit)
    )
    last_key = (F.min if reverse else F.max)("row_key").alias("last_key")
    return rows.agg(
        F.count("*").alias("n_rows"), last_key, F.max("count").alias("most_writes")
    ).first()
