"""Forecast each frequent word's count one minute ahead.

A count is modelled as the minute's total traffic times the word's share of it. Traffic changes quickly but
is common to all words, so it is forecast once. A share is noisy but mostly stable, so it is estimated over an
hour and adjusted towards more recent shares only to the extent that the difference exceeds sampling noise.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE_MS
from wordtide.store.workspace import materialize

MINUTE_COL = "minute_end_ms"
SHARE_LOOKBACK_MINUTES = (60, 4, 1)
# A more recent share gets weight 0.5 when its squared deviation from the estimate is this many times the variance.
HALF_WEIGHT_DEVIATION = 10
CYCLE_FIT_MINUTES = 60
CYCLE_LENGTHS = range(4, 61)
# Fraction of the previous minute's log residual from the fitted cycle that is expected to persist.
PERSISTENCE = 0.8


def forecast_counts(counts: DataFrame, test_minutes: int = 20) -> DataFrame:
    """Return the `actual` and `forecast` count of every frequent word in each of the last `test_minutes` minutes.

    `counts` is `(minute_end_ms, word, n)`. A word is frequent if it occurs in at least half of the
    training minutes. Each forecast uses only the minutes before its target minute.
    """
    counts = materialize(counts, "minute_counts")
    minutes = materialize(
        _with_age_and_prior_totals(
            counts.groupBy(MINUTE_COL).agg(F.sum("n").alias("total"))
        ),
        "minutes",
    )
    counts_with_age = counts.join(minutes.select(MINUTE_COL, "age"), MINUTE_COL)

    n_training = minutes.agg(F.count_if(F.col("age") > test_minutes)).scalar()
    recent = F.when(
        F.col("age") <= test_minutes + max(SHARE_LOOKBACK_MINUTES), F.struct("age", "n")
    )
    frequent_words = (
        counts_with_age.groupBy("word")
        .agg(
            F.count_if(F.col("age") > test_minutes).alias("present"),
            F.collect_list(recent).alias("recent"),
        )
        .filter((F.col("present") >= 1) & (2 * F.col("present") >= n_training))
    )
    traffic = _forecast_traffic(minutes, test_minutes)
    targets = traffic.agg(F.collect_list(F.struct(*traffic.columns))).scalar()
    shares = _with_expected_share(
        frequent_words.select("word", "recent", F.inline(targets))
    )
    forecast = F.col("expected_total") * F.col("share")
    return shares.select(
        "word",
        MINUTE_COL,
        _sum_between_ages(0, 0).alias("actual"),
        forecast.alias("forecast"),
    )


def _with_expected_share(targets: DataFrame) -> DataFrame:
    """Add the word's expected `share`, refined from the longest lookback window to the shortest."""
    share, observed = F.col("share"), F.col("seen")
    targets = targets.withColumn(
        "share",
        _sum_between_ages(1, SHARE_LOOKBACK_MINUTES[0]) / F.col("past_totals")[0],
    )
    for index, lookback in enumerate(SHARE_LOOKBACK_MINUTES[1:], start=1):
        total = F.col("past_totals")[index]
        deviation = F.pow(observed - share * total, 2) / (share * total + 1)
        updated_share = share + (observed / total - share) * deviation / (
            deviation + HALF_WEIGHT_DEVIATION
        )
        targets = targets.withColumn("seen", _sum_between_ages(1, lookback)).withColumn(
            "share", updated_share
        )
    return targets


def _with_age_and_prior_totals(totals: DataFrame) -> DataFrame:
    """Add each minute's `age` (1 for the latest) and the totals of the preceding minutes."""
    # An unpartitioned window is safe: there is one row per minute regardless of traffic.
    time_window = Window.orderBy(MINUTE_COL)
    past_totals = [
        F.sum("total").over(time_window.rowsBetween(-lookback, -1))
        for lookback in SHARE_LOOKBACK_MINUTES
    ]
    return totals.select(
        "*",
        F.row_number().over(Window.orderBy(F.desc(MINUTE_COL))).alias("age"),
        F.lag("total").over(time_window).alias("last_total"),
        F.array(*past_totals).alias("past_totals"),
    )


def _forecast_traffic(minutes: DataFrame, test_minutes: int) -> DataFrame:
    """Forecast the `expected_total` of each test minute using only earlier minutes.

    Fits a sinusoid of every candidate period to the previous hour and selects the period with the lowest
    error in that hour. Falls back to the previous total when there is not enough history.
    """
    cycle_window = Window.partitionBy("cycle").orderBy(MINUTE_COL)
    fit_window = cycle_window.rowsBetween(-CYCLE_FIT_MINUTES, -1)
    phase = (
        2
        * math.pi
        * F.pmod(F.col(MINUTE_COL) / MINUTE_MS, F.col("cycle"))
        / F.col("cycle")
    )
    fits = (
        minutes.filter(F.col("age") <= test_minutes + 2 * CYCLE_FIT_MINUTES + 1)
        .withColumn("cycle", F.explode(F.lit(list(CYCLE_LENGTHS))))
        .withColumns({"sin": F.sin(phase), "cos": F.cos(phase)})
        .withColumn("wave", _fit_sinusoid(fit_window))
    )
    fitted_total = F.when(F.col("wave") > 0, F.col("wave"))
    corrected = fitted_total * F.pow(
        F.lag(F.col("total") / fitted_total).over(cycle_window), PERSISTENCE
    )
    candidates = fits.withColumn("expected_total", F.coalesce(corrected, "last_total"))
    scored = candidates.withColumn(
        "error", F.sum(F.abs(F.col("total") - F.col("expected_total"))).over(fit_window)
    )
    return (
        scored.filter(F.col("age") <= test_minutes)
        .groupBy(MINUTE_COL, "age", "past_totals")
        .agg(
            F.min_by("expected_total", F.struct("error", "cycle")).alias(
                "expected_total"
            )
        )
    )


def _fit_sinusoid(window: WindowSpec) -> Column:
    """Fit `total` to `sin` and `cos` by least squares and return the fitted value at the current row."""

    def covariance(left: str, right: str) -> Column:
        return F.covar_pop(left, right).over(window)

    def centre(name: str) -> Column:
        return F.col(name) - F.avg(name).over(window)

    ss = covariance("sin", "sin")
    cc = covariance("cos", "cos")
    sc = covariance("sin", "cos")
    ts = covariance("total", "sin")
    tc = covariance("total", "cos")
    determinant = ss * cc - sc * sc
    seasonal = (
        (ts * cc - tc * sc) * centre("sin") + (tc * ss - ts * sc) * centre("cos")
    ) / determinant
    # The determinant is 0.25 over a full cycle; a much lower value means the window covers too little of it.
    return F.when(determinant > 0.2, F.avg("total").over(window) + seasonal)


def _sum_between_ages(min_lag: int, max_lag: int) -> Column:
    """Sum the word's counts from `min_lag` to `max_lag` minutes before the current one, inclusive."""
    in_range = F.filter(
        "recent", lambda entry: (entry["age"] - F.col("age")).between(min_lag, max_lag)
    )
    return F.aggregate(
        in_range, F.lit(0).cast("long"), lambda acc, entry: acc + entry["n"]
    )
