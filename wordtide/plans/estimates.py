"""Approximate query and ML jobs: bounded-size sketches and fitted models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import arrival_minute, batch_time
from wordtide.functions.text import nonempty_words
from wordtide.models.forecast import forecast_counts
from wordtide.models.row_width import fit_row_width
from wordtide.models.themes import compute_theme_shares
from wordtide.models.topic_classifier import TopicClassifier
from wordtide.operators import sketches
from wordtide.operators.words import count_words
from wordtide.sources.replay import replay
from wordtide.sources.tables import MESSAGES, RECORD_KEY, SCAN_REQUESTS, STOP_WORDS
from wordtide.store.workspace import resolve_output_dir, write_table
from wordtide.streaming.totals import HeavyHittersJob


def approx_distinct_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a distinct-word sketch per topic and minute, and estimate vocabulary sizes from the sketches."""
    sketches_df = sketches.build_vocabulary_sketches(MESSAGES.read(spark, data_dir))
    return sketches.estimate_vocabulary_sizes(
        write_table(sketches_df, resolve_output_dir(spark, output, "sketches"))
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each topic's most frequent words on the stream, with memory usage independent of vocabulary size."""
    return HeavyHittersJob(
        replay(spark, MESSAGES, data_dir),
        resolve_output_dir(spark, output, "heavy_hitters"),
    ).run()


def approx_word_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a fixed-size count-min sketch and use it to estimate the count of each requested word."""
    sketch_df = write_table(
        sketches.build_count_min_sketch(MESSAGES.read(spark, data_dir)),
        resolve_output_dir(spark, output, "sketch"),
    )
    requested_words_df = (
        SCAN_REQUESTS.read(spark, data_dir).select("word").dropna().distinct()
    )
    return sketches.estimate_word_counts(sketch_df, requested_words_df)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles, which indicate how far arrival-time counts diverge from event-time counts."""
    return sketches.estimate_delay_quantiles(MESSAGES.read(spark, data_dir))


def topic_classifier(
    spark: SparkSession,
    data_dir: str,
    hold_out_every: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Train and save a topic classifier on word counts, then reload it to score the holdout set."""
    deduplicated_df = MESSAGES.read(spark, data_dir).dropDuplicates(list(RECORD_KEY))
    is_holdout = F.col("msg_offset") % hold_out_every == 0
    model_path = resolve_output_dir(spark, output, "classifier")
    TopicClassifier.fit(deduplicated_df.filter(~is_holdout)).save(model_path)
    return TopicClassifier.load(spark, model_path).predict(
        deduplicated_df.filter(is_holdout)
    )


def word_count_forecast(
    spark: SparkSession, data_dir: str, test_minutes: int = 20
) -> DataFrame:
    """Forecast next-minute counts of regularly occurring words as an alerting baseline, alongside the actuals."""
    counts_df = count_words(
        MESSAGES.read(spark, data_dir), arrival_minute(), split=nonempty_words
    )
    return forecast_counts(counts_df, test_minutes)


def row_width_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model distinct words per batch as a function of batch volume, to predict row width at higher traffic."""
    return fit_row_width(
        count_words(MESSAGES.read(spark, data_dir), "topic", batch_time())
    )


def message_themes(spark: SparkSession, data_dir: str, n_themes: int = 12) -> DataFrame:
    """Fit an unsupervised theme model and return each theme's top words and per-minute share."""
    return compute_theme_shares(
        MESSAGES.read(spark, data_dir), STOP_WORDS.read(spark, data_dir), n_themes
    )
