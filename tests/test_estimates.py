"""Tests that sketches stay within their error bounds and models outperform naive baselines on held-out data."""

import bisect
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import (
    T0,
    make_data_dir,
    make_message,
    collect_sorted_rows,
    sample_data_dir,
    small,
    run_sql,
)
from wordtide.models.forecast import forecast_counts
from wordtide.models.themes import compute_theme_shares
from wordtide.models.topic_classifier import TopicClassifier
from wordtide.operators.sketches import build_task_summaries
from wordtide.plans import estimates
from wordtide.sources.replay import replay_in_parts
from wordtide.sources.tables import MESSAGES
from wordtide.streaming.recovery import run_with_failure
from wordtide.streaming.totals import HeavyHittersJob

MINUTE = 60_000


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return (
        sample_data_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue("awkward_dir")
    )


def test_approx_distinct_words_within_five_percent(spark, data_dir):
    query = """SELECT grain, topic, (arrival_ms // ms + 1) * ms, count(DISTINCT word)
        FROM words, (VALUES ('minute', 60000), ('hour', 3600000)) grains(grain, ms) GROUP BY 1, 2, 3"""
    exact_counts = {row[:3]: row[3] for row in run_sql(data_dir, query)}
    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(estimates.approx_distinct_words(spark, data_dir))
    }
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[key] - n) <= max(0.05 * n, 2)
        for key, n in exact_counts.items()
    )


def test_heavy_hitters_error_bounds_hold_across_triggers_and_restart(
    spark, data_dir, tmp_path
):
    job = HeavyHittersJob(
        replay_in_parts(spark, MESSAGES, data_dir, str(tmp_path), 3), str(tmp_path)
    )
    heavy_hitters = {
        (topic, word): (estimate, total)
        for topic, word, estimate, total in collect_sorted_rows(run_with_failure(job))
    }
    query = "SELECT topic, word, count(*), sum(count(*)) OVER (PARTITION BY topic) FROM nonempty_words GROUP BY 1, 2"
    for topic, word, n, total in run_sql(data_dir, query):
        if (topic, word) in heavy_hitters:
            estimate, reported_total = heavy_hitters.pop((topic, word))
            assert reported_total == total
            assert n >= total / 1000
            assert 0 <= n - estimate <= total / 1000
        else:
            assert n <= total / 500
    assert not heavy_hitters
    assert all(
        len(counters) <= 999
        for *_, counters in collect_sorted_rows(job.summaries.read())
    )


def test_word_lookup_never_underestimates_and_rarely_exceeds_error_bound(
    spark, data_dir
):
    exact_counts = Counter(
        dict(run_sql(data_dir, "SELECT word, count(*) FROM words GROUP BY word"))
    )
    requested_words = run_sql(
        data_dir, "SELECT DISTINCT word FROM scan_requests WHERE word IS NOT NULL"
    )
    results = collect_sorted_rows(estimates.approx_word_lookup(spark, data_dir))
    assert [(word, total) for word, _, total in results] == [
        (word, exact_counts.total()) for (word,) in sorted(requested_words)
    ]
    errors = [estimate - exact_counts[word] for word, estimate, _ in results]
    assert min(errors) >= 0
    assert sum(
        error <= math.ceil(exact_counts.total() / 10_000) for error in errors
    ) >= 0.99 * len(errors)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = """SELECT topic, list_sort(list(epoch_ms(arrival_time) - epoch_ms(record_time)))
        FROM messages WHERE timestamp_type = 0 AND record_time IS NOT NULL GROUP BY topic"""
    delays = dict(run_sql(data_dir, query))
    results = collect_sorted_rows(estimates.approx_delay_quantiles(spark, data_dir))
    levels = (10, 500, 900, 990, 999)
    assert [row[:2] for row in results] == [
        (topic, level) for topic in sorted(delays) for level in levels
    ]
    for topic, per_mille, delay, n_rows in results:
        min_rank = bisect.bisect_left(delays[topic], delay) + 1
        max_rank = bisect.bisect_right(delays[topic], delay)
        tolerance = n_rows / 2000 + 1
        assert n_rows == len(delays[topic])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= n_rows * per_mille / 1000 <= max_rank + tolerance


def test_classifier_matches_reference_naive_bayes(spark, data_dir):
    records = run_sql(
        data_dir,
        "SELECT topic, partition_id, msg_offset, coalesce(nonempty_pieces, []) FROM records",
    )
    class_counts = Counter()
    word_counts = defaultdict(Counter)
    for topic, _, offset, words in records:
        if offset % 5:
            class_counts[topic] += 1
            word_counts[topic].update(words)
    vocabulary = set().union(*word_counts.values())
    smoothed_totals = {
        topic: word_counts[topic].total() + len(vocabulary) for topic in class_counts
    }

    def score(topic, words):
        known_words = (word for word in words if word in vocabulary)
        return math.log(class_counts[topic]) + sum(
            math.log((word_counts[topic][word] + 1) / smoothed_totals[topic])
            for word in known_words
        )

    held_out = {record[:3]: record[3] for record in records if record[2] % 5 == 0}
    predictions = {
        row[:3]: row[3]
        for row in collect_sorted_rows(estimates.topic_classifier(spark, data_dir))
    }
    assert predictions.keys() == held_out.keys()
    for key, words in held_out.items():
        assert (
            score(predictions[key], words)
            >= max(score(topic, words) for topic in class_counts) - 1e-5
        )


def test_predictions_are_independent_of_common_word_threshold(spark, awkward_dir):
    records_df = MESSAGES.read(spark, awkward_dir).distinct()
    model = TopicClassifier.fit(records_df)
    none_common, some_common, all_common = (
        collect_sorted_rows(model.predict(records_df, inverse_freq))
        for inverse_freq in (1, 100, 10**9)
    )
    assert none_common == some_common == all_common
    assert len({predicted for *_, predicted in none_common}) > 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_previous_minute_baseline(spark, scale):
    query = "SELECT word, minute_end_ms, count(*) FROM nonempty_words GROUP BY ALL"
    counts = Counter(
        {
            (word, minute): n
            for word, minute, n in run_sql(sample_data_dir(scale), query)
        }
    )
    minutes = sorted({minute for _, minute in counts})
    active_minute_counts = Counter(
        word for word, minute in counts if minute < minutes[-20]
    )
    frequent_words = sorted(
        word for word, n in active_minute_counts.items() if 2 * n >= len(minutes) - 20
    )

    results = collect_sorted_rows(
        estimates.word_count_forecast(spark, sample_data_dir(scale))
    )
    actuals = [
        (word, minute, counts[word, minute])
        for word in frequent_words
        for minute in minutes[-20:]
    ]
    assert [row[:3] for row in results] == actuals
    previous_minute = dict(zip(minutes[1:], minutes, strict=False))
    naive_error = sum(
        abs(actual - counts[word, previous_minute[minute]])
        for word, minute, actual, _ in results
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in results)
        <= 0.9 * naive_error
    )


def test_forecast_captures_seasonality_without_lookahead(spark):
    def run_forecast(last_count):
        seasonal_counts = [
            round(10_000 + 5_000 * math.sin(2 * math.pi * minute / 17))
            for minute in range(89)
        ]
        rows = [
            (T0 + minute * MINUTE, "a", n)
            for minute, n in enumerate([*seasonal_counts, last_count])
        ]
        return collect_sorted_rows(
            forecast_counts(
                small(spark, "minute_end_ms long, word string, n long", rows)
            )
        )

    without_spike = run_forecast(1)
    with_spike = run_forecast(10**6)
    assert [row[-1] for row in without_spike] == [row[-1] for row in with_spike]
    assert all(
        abs(actual - forecast) < 5 for *_, actual, forecast in without_spike[:-1]
    )


def test_themes_recover_two_synthetic_vocabularies(spark, tmp_path):
    rng = random.Random(1)
    fruit = "apple pear plum fig lime".split()
    tools = "saw drill file clamp vice".split()
    message_specs = [(0, fruit)] * 90 + [(0, tools)] * 30 + [(1, tools)] * 80
    rows = [
        make_message(
            " ".join(["The", *rng.sample(words, 3), f"id{offset}"]),
            T0 + minute * MINUTE,
            offset=offset,
        )
        for offset, (minute, words) in enumerate(message_specs)
    ]
    rows += [
        make_message(None, offset=-1),
        make_message(" ", offset=-2),
        make_message("unheard", T0 + 2 * MINUTE, offset=-3),
    ]
    data_dir = make_data_dir(tmp_path, messages=[rows], stop_words=[[("the",)]])
    results = collect_sorted_rows(estimates.message_themes(spark, data_dir, n_themes=2))
    shares = {
        (frozenset(top_terms[:5]), minute): share
        for _, top_terms, minute, share, _ in results
    }
    assert {minute: n for _, _, minute, _, n in results} == {
        T0 + MINUTE: 121,
        T0 + 2 * MINUTE: 80,
        T0 + 3 * MINUTE: 1,
    }
    assert shares == pytest.approx(
        {
            (frozenset(fruit), T0 + MINUTE): 0.75,
            (frozenset(tools), T0 + MINUTE): 0.25,
            (frozenset(fruit), T0 + 2 * MINUTE): 0,
            (frozenset(tools), T0 + 2 * MINUTE): 1,
            # A record with no informative terms falls back to the overall theme distribution.
            (frozenset(fruit), T0 + 3 * MINUTE): 0.45,
            (frozenset(tools), T0 + 3 * MINUTE): 0.55,
        },
        abs=0.02,
    )


def test_theme_shares_sum_to_one_per_minute(spark, data_dir):
    totals = Counter()
    for _, top_terms, minute, share, _ in collect_sorted_rows(
        estimates.message_themes(spark, data_dir)
    ):
        assert len(set(top_terms)) == 10
        totals[minute] += share
    assert totals
    assert all(math.isclose(total, 1) for total in totals.values())


def test_row_width_model_handles_zero_variance(spark, tmp_path):
    lines_by_topic = {
        "same volume": ["a a b", "a b c", "c c c"],
        "same width": ["a b c", "a b c c", "a b c c c"],
    }
    rows = [
        make_message(line, T0 + 2000 * i, topic=topic)
        for topic, lines in lines_by_topic.items()
        for i, line in enumerate(lines)
    ]
    assert collect_sorted_rows(
        estimates.row_width_model(spark, make_data_dir(tmp_path, messages=[rows]))
    ) == [
        ("same volume", 3, None, None, None),
        ("same width", 3, pytest.approx(3), 0, None),
    ]


def test_task_summary_size_is_bounded_for_large_vocabulary(spark):
    message_text = F.concat_ws(
        " ", F.concat(F.lit("id"), "id"), F.when(F.col("id") % 10 == 0, "common")
    )
    columns = F.lit("chat").alias("topic"), message_text.cast("binary").alias(
        "msg_value"
    )
    messages_df = spark.range(0, 300_000, numPartitions=3).select(*columns)
    summary_rows = collect_sorted_rows(build_task_summaries(messages_df, n_counters=50))
    assert len(summary_rows) <= 3 * 51
    assert sum(n for _, word, n in summary_rows if word is None) == 330_000
    assert (
        0
        <= 30_000 - sum(n for _, word, n in summary_rows if word == "common")
        <= 330_000 / 51
    )


def test_themes_are_recovered_from_large_vocabulary(spark):
    # Each theme has its own 40,000 terms, and each term appears in about eight records.
    theme = F.col("id") % 2
    terms = [
        F.concat(theme, F.lit("x"), F.pmod(F.xxhash64("id", F.lit(n)), F.lit(40_000)))
        for n in range(16)
    ]
    common_term = F.concat(F.lit("common"), theme)
    messages_df = spark.range(40_000).select(
        F.lit("chat").alias("topic"),
        F.lit(0).alias("partition_id"),
        F.col("id").alias("msg_offset"),
        F.concat_ws(" ", *terms, F.when(F.col("id") < 20_000, common_term))
        .cast("binary")
        .alias("msg_value"),
        F.timestamp_millis(
            T0 + MINUTE * (theme + 2 * F.floor(F.col("id") / 20_000))
        ).alias("arrival_time"),
    )
    results = collect_sorted_rows(
        compute_theme_shares(
            messages_df,
            small(spark, "word string", []),
            n_themes=2,
            terms_per_block=200_000,
        )
    )
    shares = {
        (top_terms[0], (minute - T0) // MINUTE): share
        for _, top_terms, minute, share, _ in results
    }
    assert {n_records for *_, n_records in results} == {10_000}
    assert all(shares[f"common{minute % 2}", minute + 1] > 0.95 for minute in range(4))
