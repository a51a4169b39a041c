"""Time series jobs over the stored counts."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import series
from wordtide.operators.cells import counts_from_writes
from wordtide.sources.tables import CELL_WRITES, STOP_WORDS, WATCH_RULES
from wordtide.store.workspace import resolve_output_dir, write_table


def count_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up the two-second counts to minute, hour and day grains for dashboards."""
    return write_table(
        series.rollup(_read_stored_counts(spark, data_dir)),
        resolve_output_dir(spark, output, "rollup"),
        ["grain"],
    )


def word_major_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Re-key the store by word and hour, so that a word's series can be read without a full scan."""
    sorted_df = series.build_hourly_word_series(
        _read_stored_counts(spark, data_dir)
    ).orderBy("word", "hour_end_ms")
    return write_table(sorted_df, resolve_output_dir(spark, output, "series"))


def watched_word_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-minute series for each watched word, zero-filling cells missing from the sparse store."""
    return series.watched_series(
        _read_stored_counts(spark, data_dir), WATCH_RULES.read(spark, data_dir)
    )


def top_words_per_minute(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank the most frequent words per minute, excluding stop words, and report rank changes."""
    return series.get_top_words(
        _read_stored_counts(spark, data_dir), STOP_WORDS.read(spark, data_dir), k
    )


def trending_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the words whose share increased most between consecutive ten-minute periods."""
    return series.find_trending_words(_read_stored_counts(spark, data_dir), k=k)


def word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in which a word's frequency far exceeds its trailing 15-minute baseline."""
    return series.detect_bursts(_read_stored_counts(spark, data_dir))


def word_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored word: first and last occurrence, peak, longest streak and longest gap."""
    return series.compute_word_lifetimes(_read_stored_counts(spark, data_dir))


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track growth and drift in the vocabulary, which determines the store's set of columns."""
    return series.compute_vocabulary_drift(_read_stored_counts(spark, data_dir))


def word_series_correlation(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Find the words whose count series correlate with each watched word's series."""
    return series.find_correlated_words(
        _read_stored_counts(spark, data_dir), WATCH_RULES.read(spark, data_dir), k=k
    )


def _read_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_from_writes(CELL_WRITES.read(spark, data_dir))
