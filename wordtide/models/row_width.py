"""Heaps' law for batches: how the number of distinct words grows with the total word count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_row_width(counts: DataFrame) -> DataFrame:
    """Fit width = factor * volume ^ exponent for each topic by log-log regression.

    `counts` is `(topic, batch_time_ms, word, n)`. Constant variables are detected on the raw
    integers, because the floating-point variance of equal logarithms may not be exactly zero.
    """
    batches = counts.groupBy("topic", "batch_time_ms").agg(
        F.sum("n").alias("volume"), F.count("*").alias("width")
    )
    x, y = F.log("volume"), F.log("width")
    volume_varies = F.min("volume") < F.max("volume")
    width_varies = F.min("width") < F.max("width")
    exponent = F.when(
        volume_varies, F.when(width_varies, F.regr_slope(y, x)).otherwise(0.0)
    )
    return batches.groupBy("topic").agg(
        F.count("*").alias("n_batches"),
        F.exp(F.avg(y) - exponent * F.avg(x)).alias("factor"),
        exponent.alias("exponent"),
        F.when(volume_varies & width_varies, F.regr_r2(y, x)).alias("r2"),
    )
