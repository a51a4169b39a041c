"""Batch and period arithmetic on epoch milliseconds, independent of the session time zone.

Periods are tumbling windows identified by their end time. Use `period_end` to assign a timestamp
to a period. For a batch time, which is already the end of an interval, use `round_up` instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_MS = 2_000
MINUTE_MS = 60_000
TEN_MINUTES_MS = 600_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def round_down(value: Column, step: int) -> Column:
    """Round down to a multiple of `step`. Negative values round towards negative infinity."""
    return value - F.pmod(value, F.lit(step))


def round_up(value: Column, step: int) -> Column:
    """Round up to the smallest multiple of `step` at or above the value."""
    return value + F.pmod(-value, F.lit(step))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division; `/` would cast to double and lose precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def period_end(timestamp: Column | str, length_ms: int) -> Column:
    """Return the end of the period containing a timestamp. A timestamp on a boundary belongs to the next period."""
    return round_down(F.unix_millis(timestamp), length_ms) + length_ms


def batch_time(
    timestamp: Column | str = "arrival_time", interval_ms: int = BATCH_MS
) -> Column:
    """Return the end of the batch interval containing a timestamp, aliased as `batch_time_ms`."""
    return period_end(timestamp, interval_ms).alias("batch_time_ms")


def arrival_minute() -> Column:
    """Return the end of the minute in which a message arrived, aliased as `minute_end_ms`."""
    return period_end("arrival_time", MINUTE_MS).alias("minute_end_ms")
