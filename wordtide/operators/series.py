"""Time series analysis of stored counts: rollups, rankings, trends, bursts and correlations.

The input schema is `(batch_time_ms, word, n)`. Window functions run over rows pre-aggregated by word
and period, so window partitions grow with the time range rather than with a word's frequency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import (
    BATCH_MS,
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    TEN_MINUTES_MS,
    integer_divide,
    round_up,
)
from wordtide.functions.numbers import exact_ratio_sort_key, to_decimal
from wordtide.operators.cells import period_counts
from wordtide.operators.ordered import sessionize_intervals, top_k_per_group
from wordtide.store.workspace import materialize

GRAINS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}
MINUTE_COL = "minute_end_ms"
PERIOD_COL = "period_end_ms"


def rollup(counts: DataFrame) -> DataFrame:
    """Compute each word's total count, number of batches and peak count per minute, hour and day."""
    minute_counts = counts.groupBy(
        round_up(F.col("batch_time_ms"), MINUTE_MS).alias(MINUTE_COL), "word"
    ).agg(
        F.sum("n").alias("n"), F.count("*").alias("n_batches"), F.max("n").alias("peak")
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            round_up(F.col(MINUTE_COL), period_ms).alias(PERIOD_COL),
        )
        for grain, period_ms in GRAINS.items()
    ]
    return (
        minute_counts.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", PERIOD_COL, "word")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_batches").alias("n_batches"),
            F.max("peak").alias("peak"),
        )
    )


def build_hourly_word_series(counts: DataFrame) -> DataFrame:
    """Collect each word's counts into one `series` array per hour, which bounds the array size."""
    return counts.groupBy(
        "word", round_up(F.col("batch_time_ms"), HOUR_MS).alias("hour_end_ms")
    ).agg(
        F.sort_array(F.collect_list(F.struct("batch_time_ms", "n"))).alias("series"),
        F.sum("n").alias("total"),
    )


def get_watched_words(rules: DataFrame) -> DataFrame:
    """Return the distinct non-null words in the watch rules."""
    return rules.select("word").filter(F.col("word").isNotNull()).distinct()


def watched_series(
    counts: DataFrame, rules: DataFrame, lookback_ms: int = 4 * MINUTE_MS
) -> DataFrame:
    """Return each watched word's count, share, running total and moving average for every minute with data."""
    watched_words = get_watched_words(rules)
    # Unwatched words share one null group, which is needed only for the per-minute total.
    minute_counts = (
        counts.join(watched_words.withColumn("watched", F.col("word")), "word", "left")
        .groupBy(
            round_up(F.col("batch_time_ms"), MINUTE_MS).alias(MINUTE_COL), "watched"
        )
        .agg(F.sum("n").alias("n"))
    )
    entries = F.collect_list(
        F.when(F.col("watched").isNotNull(), F.struct("watched", "n"))
    )
    per_minute = minute_counts.groupBy(MINUTE_COL).agg(
        F.sum("n").alias("total"), F.map_from_entries(entries).alias("by_word")
    )
    dense_series = per_minute.withColumn(
        "word", F.explode(watched_words.agg(F.collect_list("word")).scalar())
    ).withColumn("n", F.coalesce(F.try_element_at("by_word", F.col("word")), F.lit(0)))
    time_window = Window.partitionBy("word").orderBy(MINUTE_COL)
    return dense_series.select(
        "word",
        MINUTE_COL,
        "n",
        (F.col("n") / F.col("total")).alias("share"),
        F.sum("n").over(time_window).alias("running_total"),
        F.avg("n").over(time_window.rangeBetween(-lookback_ms, 0)).alias("moving_avg"),
    )


def get_top_words(counts: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent non-stop words per minute, with their rank in the previous minute."""
    candidates = counts.filter(F.col("word") != "").join(
        stop_words, "word", "left_anti"
    )
    ranked = top_k_per_group(
        period_counts(candidates, MINUTE_MS, MINUTE_COL),
        [MINUTE_COL],
        [F.desc("n"), "word"],
        k,
    )
    return ranked.select(
        MINUTE_COL,
        "pos",
        "word",
        "n",
        _previous_period_value("pos", MINUTE_COL, MINUTE_MS).alias("previous_pos"),
    )


def find_trending_words(
    counts: DataFrame, period_ms: int = TEN_MINUTES_MS, min_count: int = 5, k: int = 20
) -> DataFrame:
    """Return the top `k` words per period by lift in share over the previous period, with add-one smoothing."""
    counts_by_period = materialize(
        period_counts(counts, period_ms, PERIOD_COL), "period_counts"
    )
    candidates = counts_by_period.withColumn(
        "previous_n",
        F.coalesce(_previous_period_value("n", PERIOD_COL, period_ms), F.lit(0)),
    ).filter((F.col("word") != "") & (F.col("n") >= min_count))

    # Both totals are constant within a period, so they do not affect the ranking.
    smoothed_previous_n = F.col("previous_n") + 1
    ranked = top_k_per_group(
        candidates,
        [PERIOD_COL],
        [exact_ratio_sort_key(F.col("n"), smoothed_previous_n).desc(), "word"],
        k,
    )
    lift = (F.col("n") / F.col("total")) / (
        smoothed_previous_n / F.col("previous_total")
    )
    return (
        ranked.join(_compute_period_totals(counts_by_period, period_ms), PERIOD_COL)
        .filter(F.col("previous_total").isNotNull())
        .select(PERIOD_COL, "pos", "word", "n", "previous_n", lift.alias("lift"))
    )


def detect_bursts(
    counts: DataFrame, baseline_minutes: int = 15, factor: int = 4, min_count: int = 5
) -> DataFrame:
    """Find runs of consecutive minutes in which a word's count is at least `factor` times its trailing average."""
    baseline_ms = baseline_minutes * MINUTE_MS
    minute_counts = materialize(
        period_counts(counts, MINUTE_MS, MINUTE_COL), "minute_counts"
    )
    baseline_window = (
        Window.partitionBy("word").orderBy(MINUTE_COL).rangeBetween(-baseline_ms, -1)
    )
    burst_minutes = minute_counts.withColumn(
        "baseline", F.coalesce(F.sum("n").over(baseline_window), F.lit(0))
    ).filter(
        (F.col("n") >= min_count)
        & (baseline_minutes * F.col("n") >= factor * F.col("baseline"))
        & (
            F.col(MINUTE_COL)
            >= minute_counts.agg(F.min(MINUTE_COL)).scalar() + baseline_ms
        )
    )
    return (
        sessionize_intervals(burst_minutes, ["word"], MINUTE_COL, MINUTE_COL, MINUTE_MS)
        .groupBy("word", F.col("stretch_start").alias("first_minute_ms"))
        .agg(
            F.max(MINUTE_COL).alias("last_minute_ms"),
            F.sum("n").alias("total"),
            F.max("n").alias("peak"),
        )
    )


def compute_word_lifetimes(counts: DataFrame) -> DataFrame:
    """Compute each word's first, last and peak batch, longest run of consecutive batches and longest gap.

    Common words appear in every batch, so statistics are computed per hour and then merged,
    accounting for runs and gaps that cross hour boundaries.
    """
    batch_time = F.col("batch_time_ms")
    intra_hour_window = Window.partitionBy("word", "hour").orderBy(batch_time)
    with_runs = (
        counts.withColumn("hour", round_up(batch_time, HOUR_MS))
        .withColumn("step", batch_time - F.lag(batch_time).over(intra_hour_window))
        .withColumn(
            "run_start",
            F.max(F.when(~F.col("step").eqNullSafe(BATCH_MS), batch_time)).over(
                intra_hour_window
            ),
        )
        .withColumn("first_ms", F.min(batch_time).over(intra_hour_window))
    )
    hourly_stats = with_runs.groupBy("word", "hour", "first_ms").agg(
        F.max(batch_time).alias("last_ms"),
        F.count("*").alias("n_batches"),
        F.sum("n").alias("total"),
        F.max("n").alias("peak"),
        F.min_by(batch_time, F.struct(-F.col("n"), batch_time)).alias("peak_ms"),
        F.max("step").alias("longest_step"),
        F.max(batch_time - F.col("run_start")).alias("longest_run_ms"),
        F.max(F.when(F.col("run_start") == F.col("first_ms"), batch_time)).alias(
            "first_run_end"
        ),
        F.max("run_start").alias("last_run_start"),
    )

    cross_hour_window = Window.partitionBy("word").orderBy("hour")
    continues_run = F.col("border_step").eqNullSafe(BATCH_MS)
    starts_new_run = ~continues_run | (F.col("last_run_start") > F.col("first_ms"))
    previous_run_start = F.max(F.when(starts_new_run, F.col("last_run_start"))).over(
        cross_hour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_boundary_stats = hourly_stats.withColumn(
        "border_step", F.col("first_ms") - F.lag("last_ms").over(cross_hour_window)
    ).withColumn(
        "crossing_run_ms",
        F.when(continues_run, F.col("first_run_end") - previous_run_start),
    )
    return with_boundary_stats.groupBy("word").agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("n_batches").alias("n_batches"),
        F.sum("total").alias("total"),
        F.min_by("peak_ms", F.struct(-F.col("peak"), "peak_ms")).alias("peak_ms"),
        (
            integer_divide(
                F.max(F.greatest("longest_run_ms", "crossing_run_ms")), BATCH_MS
            )
            + 1
        ).alias("longest_run"),
        F.max(F.greatest("longest_step", "border_step")).alias("longest_gap_ms"),
    )


def compute_vocabulary_drift(
    counts: DataFrame, period_ms: int = TEN_MINUTES_MS
) -> DataFrame:
    """Compute each period's vocabulary size, growth and Jensen-Shannon divergence (in bits)
    from the previous period.

    The divergence is 1 minus a sum over the words present in both periods, so no rows are needed
    for words missing from the current period.
    """
    counts_by_period = materialize(
        period_counts(counts, period_ms, PERIOD_COL), "period_counts"
    )
    with_previous = counts_by_period.withColumns(
        {
            "previous_n": _previous_period_value("n", PERIOD_COL, period_ms),
            "is_new": F.lag(PERIOD_COL)
            .over(Window.partitionBy("word").orderBy(PERIOD_COL))
            .isNull(),
        }
    ).join(_compute_period_totals(counts_by_period, period_ms), PERIOD_COL)

    p = F.col("n") / F.col("total")
    q = F.col("previous_n") / F.col("previous_total")
    overlap = F.sum(p * F.log2((p + q) / p) + q * F.log2((p + q) / q)) / 2
    divergence = F.greatest(1 - F.coalesce(overlap, F.lit(0.0)), F.lit(0.0))
    per_period = with_previous.groupBy(PERIOD_COL).agg(
        F.count("*").alias("n_words"),
        F.count_if("is_new").alias("n_new"),
        F.when(F.count("previous_total") > 0, divergence).alias("divergence"),
    )
    vocabulary_size = F.sum("n_new").over(Window.orderBy(PERIOD_COL))
    return per_period.select(
        PERIOD_COL,
        "n_words",
        "n_new",
        vocabulary_size.alias("vocabulary_size"),
        "divergence",
    )


def find_correlated_words(
    counts: DataFrame, rules: DataFrame, min_minutes: int = 5, k: int = 10
) -> DataFrame:
    """Return the top `k` words for each watched word by positive Pearson correlation of per-minute counts.

    A positive correlation requires a minute containing both words, so the sparse counts are multiplied
    without filling in zeros. The moments are exact; rounding occurs only in the final division.
    """
    minute_counts = materialize(
        period_counts(counts, MINUTE_MS, MINUTE_COL), "minute_counts"
    )
    n_minutes = minute_counts.agg(F.count_distinct(MINUTE_COL)).scalar()
    word_window = Window.partitionBy("word")
    with_moments = minute_counts.withColumns(
        {
            "present": F.count("*").over(word_window),
            "total": F.sum("n").over(word_window),
            "squares": F.sum(to_decimal("n") * to_decimal("n")).over(word_window),
        }
    ).withColumn(
        "spread",
        (n_minutes * F.col("squares") - to_decimal("total") * to_decimal("total")).cast(
            "double"
        ),
    )
    nonconstant_series = with_moments.filter(F.col("spread") > 0)

    watched_cols = [
        F.col(name).alias(f"watched_{name}")
        for name in ("word", "n", "total", "spread")
    ]
    watched_rows = nonconstant_series.join(
        get_watched_words(rules), "word", "left_semi"
    )
    watched_counts = materialize(
        watched_rows.select(MINUTE_COL, *watched_cols), "watched_series"
    )
    dot_products = (
        nonconstant_series.filter(
            (F.col("word") != "") & (F.col("present") >= min_minutes)
        )
        .join(watched_counts, MINUTE_COL)
        .filter(F.col("word") != F.col("watched_word"))
        .groupBy(
            "watched_word", "watched_total", "watched_spread", "word", "total", "spread"
        )
        .agg(F.sum(to_decimal("n") * to_decimal("watched_n")).alias("products"))
    )
    covariance = n_minutes * F.col("products") - to_decimal("total") * to_decimal(
        "watched_total"
    )
    r = covariance.cast("double") / F.sqrt(F.col("spread") * F.col("watched_spread"))
    positive_correlations = dot_products.withColumn("r", r).filter(F.col("r") > 0)
    return top_k_per_group(
        positive_correlations, ["watched_word"], [F.round("r", 9).desc(), "word"], k
    ).select("watched_word", "pos", "word", "r")


def _previous_period_value(value_col: str, period_col: str, period_ms: int) -> Column:
    """Return the word's value in the immediately preceding period, or null if it has no row in that period."""
    time_window = Window.partitionBy("word").orderBy(period_col)
    return F.when(
        F.lag(period_col).over(time_window) == F.col(period_col) - period_ms,
        F.lag(value_col).over(time_window),
    )


def _compute_period_totals(counts_by_period: DataFrame, period_ms: int) -> DataFrame:
    """Compute each period's `total` over all words, and `previous_total` (null if the previous period has no counts)."""
    totals = counts_by_period.groupBy(PERIOD_COL).agg(F.sum("n").alias("total"))
    previous_totals = totals.select(
        (F.col(PERIOD_COL) + period_ms).alias(PERIOD_COL),
        F.col("total").alias("previous_total"),
    )
    return materialize(
        totals.join(previous_totals, PERIOD_COL, "left"), "period_totals"
    )
