"""Encode and decode stored counts: row key `<epoch ms> ms`, UTF-8 qualifier, four-byte value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTS_TABLE = "test_counts"
COUNTS_FAMILY = "word_counts"
ROW_KEY_SUFFIX = " ms"
MAX_COUNT = 2**31 - 1


def make_row_key(batch_time_ms: Column) -> Column:
    """Build the row key for a batch time."""
    return F.concat(batch_time_ms.cast("string"), F.lit(ROW_KEY_SUFFIX))


def is_batch_row_key(row_key: Column) -> Column:
    """Check whether a row key is exactly 13 ASCII digits followed by the suffix."""
    return row_key.rlike(rf"\A[0-9]{{13}}{ROW_KEY_SUFFIX}\z")


def parse_batch_time(row_key: Column) -> Column:
    """Parse the batch time preceding the row key suffix, or return null if it cannot be parsed."""
    return F.substring_index(row_key, ROW_KEY_SUFFIX, 1).try_cast("long")


def encode_count(n: Column) -> Column:
    """Encode a count as four big-endian bytes. An out-of-range count fails the job instead of wrapping around."""
    range_error = F.raise_error(
        F.concat(F.lit("count does not fit in four bytes: "), n.cast("string"))
    )
    return F.unhex(
        F.lpad(F.hex(F.when(n.between(0, MAX_COUNT), n).otherwise(range_error)), 8, "0")
    )


def decode_count(value: Column) -> Column:
    """Decode four big-endian bytes as a signed integer. Return null for any other length."""
    unsigned = F.conv(F.hex(value), 16, 10).cast("long")
    return F.when(
        F.octet_length(value) == 4, F.shiftright(F.shiftleft(unsigned, 32), 32)
    )
