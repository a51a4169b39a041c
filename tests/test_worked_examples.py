"""Check jobs against hand-computed results on small tables that cover their boundary conditions."""

import math

import pytest

from tests.support import (
    T0,
    assert_same_rows,
    cell_write,
    make_data_dir,
    make_message,
    collect_sorted_rows,
)
from wordtide.plans import counting, language, log, series, store

MINUTE, HOUR = 60_000, 3_600_000
B1, B2 = T0 + 2000, T0 + 4000
M1 = T0 + MINUTE
M2 = T0 + 2 * MINUTE
M3 = T0 + 3 * MINUTE
P1, P2 = T0 + 10 * MINUTE, T0 + 20 * MINUTE


def counts(*entries: tuple[int, str, int]) -> list[tuple]:
    """Build a cell write for each (batch time, word, count) tuple."""
    return [
        cell_write(write_id, word, n, batch=batch_time_ms)
        for write_id, (batch_time_ms, word, n) in enumerate(entries)
    ]


def key(batch_time_ms: int) -> str:
    return f"{batch_time_ms} ms"


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job, expected, **tables):
        data_dir = make_data_dir(
            tmp_path, **{name: [rows] for name, rows in tables.items()}
        )
        assert_same_rows(collect_sorted_rows(job(spark, data_dir)), expected)

    return assert_job_output


def test_wide_row_lists_only_valid_current_counts_in_byte_order(check):
    writes = counts(
        (B1, "b", 1),
        (B1, "", 2),
        (B1, "B", 3),
        (B1, "gone", 4),
        (B1, "gone", 0),
        (B2, "a", -1),
    )
    entries = [{"word": "", "n": 2}, {"word": "B", "n": 3}, {"word": "b", "n": 1}]
    check(store.wide_row, [(key(B1), entries, 3, 6)], cell_writes=writes)


def test_export_selects_latest_write_by_timestamp_then_write_id(check):
    writes = [cell_write(2**63 - 1, "a", 1), cell_write(-(2**63), "a", 2, at=T0 + 1)]
    writes += [
        cell_write(2**63 - 2, "b", 3),
        cell_write(2**63 - 3, "b", 4),
        cell_write(-1, "b", 5),
    ]
    check(store.stored_counts_export, [(T0, "a", 2), (T0, "b", 3)], cell_writes=writes)


def test_skip_empty_drops_space_only_and_null_values_but_keeps_empty_string(check):
    check(
        counting.skip_empty,
        [(key(B2),)],
        messages=[make_message("  "), make_message(None, B1 - 1), make_message("", B1)],
    )


def test_word_postings_deduplicates_records(check):
    rows = [make_message("a a", offset=2)] * 2 + [
        make_message("a", topic="alerts", offset=9)
    ]
    postings = [
        {"topic": "alerts", "partition_id": 0, "msg_offset": 9, "n": 1},
        {"topic": "chat", "partition_id": 0, "msg_offset": 2, "n": 2},
    ]
    check(log.word_postings, [(B1, "a", postings, 3)], messages=rows)


def test_deduplication_keeps_first_attempt_and_records_with_null_record_time(check):
    attempts = [
        make_message("a", arrival_ms, offset=offset, record_time=T0, key=None)
        for offset, arrival_ms in ((1, B1), (2, T0), (2, T0))
    ]
    null_time_rows = [
        make_message("b", offset=3),
        make_message("b", offset=4),
        make_message("b", offset=4),
    ]
    expected = [(B1, "a", 0, 2), (B1, "b", 2, 3), (B2, "a", 1, 1)]
    check(log.deduplicated_word_count, expected, messages=attempts + null_time_rows)


def test_offset_gaps_are_detected_within_and_across_blocks(check):
    block_size = 2**18
    offsets = [5, 6, 6, 7, 9, block_size - 1, block_size, 3 * block_size]
    rows = [make_message(None, T0 + offset % 100, offset=offset) for offset in offsets]
    expected = [
        ("chat", 0, 8, 8, 1, T0 + 7, T0 + 9, True),
        ("chat", 0, 10, block_size - 2, block_size - 11, T0 + 9, T0 + 43, True),
        (
            "chat",
            0,
            block_size + 1,
            3 * block_size - 1,
            2 * block_size - 1,
            T0 + 44,
            T0 + 32,
            True,
        ),
    ]
    check(log.offset_gaps, expected, messages=rows, topics=[("chat", "compact", None)])


def test_offsets_for_times_returns_min_offset_at_or_after_timestamp(check):
    rows = [
        make_message("", M1, offset=1),
        make_message("", offset=2),
        make_message("", M1 - 1, partition=1, offset=7),
    ]
    expected = [
        (T0, "chat", 0, 1, 2),
        (T0, "chat", 1, 7, 1),
        (M1, "chat", 0, 1, 2),
        (M1, "chat", 1, 8, 0),
    ]
    check(log.offsets_for_times, expected, messages=rows)


def test_partition_load_breaks_sender_ties_by_unsigned_byte_order(check):
    rows = [
        make_message("ab", key=b"\xff"),
        make_message("c", offset=1, key=b"z"),
        make_message(None, B1, offset=2, key=None),
    ]
    expected = [("chat", 0, 3, 3, 1.5, 2, "7A", 1), ("chat", 1, 1, 0, 0.5, 1, None, 0)]
    check(
        log.partition_load,
        expected,
        messages=[*rows, rows[0], make_message("", partition=1, key=None)],
    )


def test_consumer_lag_uses_latest_commit_even_if_offset_is_null(check):
    rows = [make_message("", T0 + offset, offset=offset) for offset in (1, 4, 4, 6)]
    commits = [
        (1, "a", "chat", 0, 9, T0),
        (2, "a", "chat", 0, 4, T0),
        (3, "b", "chat", 0, 1, T0),
    ]
    commits += [(4, "b", "chat", 0, None, T0 + 1), (5, "c", "chat", 0, 99, T0)]
    expected = [
        ("a", "chat", 0, 4, 7, 3, 2, T0 + 4),
        ("b", "chat", 0, None, 7, None, None, None),
        ("c", "chat", 0, 99, 7, 0, 0, None),
    ]
    groups = [(name, "chat,chat", None) for name in "abc"] + [("d", " chat", None)]
    check(
        log.consumer_lag,
        expected,
        messages=rows,
        offset_commits=commits,
        consumer_groups=groups,
    )


def test_lag_history_uses_arrivals_at_or_before_commit_time(check):
    rows = [
        make_message("", T0 + 10, offset=5),
        make_message("", T0 + 30, offset=3),
        make_message("", T0 + 31, offset=8),
    ]
    commits = [
        (1, "g", "chat", 0, 0, T0 + 9),
        (2, "g", "chat", 0, 3, T0 + 30),
        (3, "g", "chat", 0, 7, T0 + 30),
    ]
    expected = [(1, "g", None, None, 0), (2, "g", 6, 3, 20), (3, "g", 6, 0, 0)]
    check(log.consumer_lag_history, expected, messages=rows, offset_commits=commits)


def test_rewind_reprocesses_half_open_offset_range(check):
    rows = [
        make_message("a b", offset=2),
        make_message("a b", offset=2),
        make_message(None, offset=3),
        make_message("c", offset=4),
    ]
    commits = [
        (commit_id, "g", "chat", 0, offset, T0)
        for commit_id, offset in enumerate([4, None, 2, 2, 1])
    ]
    check(
        log.recounted_words,
        [(2, "g", 2, 4, 2, 2), (4, "g", 1, 2, 0, 0)],
        messages=rows,
        offset_commits=commits,
    )


def test_reconcile_classifies_matching_mismatched_missing_and_extra_words(check):
    writes = counts(
        (B1, "same", 1), (B1, "other", 5), (B1, "extra", 2), (B2, "alone", 1)
    )
    expected = [(B1, 1, 1, 1, 1, -5), (B2, 0, 0, 0, 1, -1)]
    check(
        store.store_reconcile,
        expected,
        cell_writes=writes,
        messages=[make_message("same other missing")],
    )


def test_store_gap_requires_at_least_one_missing_batch(check):
    writes = counts(
        (T0, "a", 1),
        (B1, "a", 1),
        (B2 + 1, "a", 2),
        (B2 + 1, "b", 3),
        (B2 + 2000, "a", 1),
    )
    check(store.store_gaps, [(B1, B2 + 1, 1, 5)], cell_writes=writes)


def test_duplicate_writes_are_not_counted_as_overwrites(check):
    writes = [
        cell_write(1, "a", 5, at=T0 + 7),
        cell_write(2, "a", 8),
        cell_write(3, "a", 5, at=T0 + 1),
    ]
    expected = [(key(T0), "word_counts", "61", 3, 2, 8, 5, -3, 7)]
    check(
        store.overwritten_cells,
        expected,
        cell_writes=[*writes, *[cell_write(4, "b", 1)] * 2],
    )


def test_write_latency_uses_first_write_per_cell(check):
    writes = [
        cell_write(1, "a", 1, batch=B1, at=B1 + 2000),
        cell_write(2, "a", 1, batch=B1, at=B1 + 9000),
    ]
    writes += [
        cell_write(3, "a", 1, batch=M1, at=M1 - 5),
        cell_write(4, "b", 1, batch=M1, at=M1 + 2001),
    ]
    check(store.write_latency, [(M1, 2, 3, 2000, 2001, 2001, 1)], cell_writes=writes)


def test_store_changes_excludes_cells_reverted_to_original_value(check):
    last_export_ms = store.LAST_EXPORT_MS
    history = [
        ("back", 1, last_export_ms),
        ("back", 2, last_export_ms + 1),
        ("back", 1, last_export_ms + 2),
        ("a", 1, last_export_ms),
        ("a", 2, last_export_ms + 1),
    ]
    writes = [
        cell_write(i, word, n, at=written_at_ms)
        for i, (word, n, written_at_ms) in enumerate(
            [*history, ("b", 3, last_export_ms + 1)]
        )
    ]
    expected = [
        (key(T0), "word_counts", "61", "update", "00000001", "00000002"),
        (key(T0), "word_counts", "62", "insert", None, "00000003"),
    ]
    check(store.store_changes, expected, cell_writes=writes)


def test_validation_writes_valid_current_cells_to_clean_table(spark, tmp_path):
    writes = counts(
        (T0, "a", 0), (T0, "a", 1), (T0, "b", 1), (T0, "b", 0), (T0 + 1, "c", 0)
    )
    invalid_df = store.cell_validation(
        spark,
        make_data_dir(tmp_path / "data", cell_writes=[writes]),
        output=f"{tmp_path}/out",
    )
    assert collect_sorted_rows(invalid_df["write_id", "reason"]) == [
        (3, "not_positive"),
        (4, "off_interval"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/table=clean")["write_id", "qualifier"]
    ) == [(1, b"a")]


RANGE_SCAN_COUNTS = counts((T0, "a", 1), (T0, "", 2), (B1, "", 4), (B2, "a", 8))
SCAN_REQUESTS = [
    (1, None, None, key(B2), None),
    (2, "a", key(T0), None, 1),
    (3, "", key(B1), "2", 0),
    (4, None, key(B2), key(T0), None),
]


def test_scans_include_start_row_and_exclude_stop_row(check):
    expected = [
        (1, 2, 3, key(T0), key(B1)),
        (2, 1, 1, key(T0), key(T0)),
        (3, 0, 0, None, None),
        (4, 0, 0, None, None),
    ]
    check(
        store.bulk_row_scans,
        expected,
        cell_writes=RANGE_SCAN_COUNTS,
        scan_requests=SCAN_REQUESTS,
    )


def test_range_totals_ignore_the_row_limit(check):
    expected = [(1, 7, 2), (2, 9, 2), (3, 4, 1), (4, 0, 0)]
    check(
        store.word_range_totals,
        expected,
        cell_writes=RANGE_SCAN_COUNTS,
        scan_requests=SCAN_REQUESTS,
    )


def test_rollup_assigns_boundary_batch_to_preceding_hour(check):
    expected = [
        ("day", T0 + 23 * HOUR, "a", 7, 3, 4),
        ("hour", T0, "a", 1, 1, 1),
        ("hour", T0 + HOUR, "a", 6, 2, 4),
        ("minute", T0, "a", 1, 1, 1),
        ("minute", M1, "a", 6, 2, 4),
    ]
    check(
        series.count_rollup,
        expected,
        cell_writes=counts((T0, "a", 1), (B1, "a", 2), (M1, "a", 4)),
    )


def test_word_major_table_sorts_batches_within_each_hour(check):
    next_hour_batches = [{"batch_time_ms": B1, "n": 2}, {"batch_time_ms": M1, "n": 4}]
    expected = [
        ("a", T0, [{"batch_time_ms": T0, "n": 1}], 1),
        ("a", T0 + HOUR, next_hour_batches, 6),
    ]
    check(
        series.word_major_table,
        expected,
        cell_writes=counts((M1, "a", 4), (T0, "a", 1), (B1, "a", 2)),
    )


def test_watched_series_is_zero_filled_with_five_minute_moving_average(check):
    writes = counts(
        (T0, "a", 6),
        (T0 + 4 * MINUTE, "b", 1),
        (T0 + 5 * MINUTE, "a", 1),
        (T0 + 5 * MINUTE, "b", 3),
    )
    expected = [
        ("a", T0, 6, 1, 6, 6),
        ("a", T0 + 4 * MINUTE, 0, 0, 6, 3),
        ("a", T0 + 5 * MINUTE, 1, 0.25, 7, 0.5),
    ]
    check(
        series.watched_word_series,
        expected,
        cell_writes=writes,
        watch_rules=[(1, "a", "x", 9), (2, "a", None, 0)],
    )


def test_top_words_previous_rank_uses_only_preceding_minute(check):
    writes = counts(
        (T0, "b", 2),
        (T0, "a", 2),
        (T0, "", 9),
        (T0, "the", 9),
        (M1, "b", 1),
        (M3, "b", 1),
    )
    expected = [
        (T0, 1, "a", 2, None),
        (T0, 2, "b", 2, None),
        (M1, 1, "b", 1, 2),
        (M3, 1, "b", 1, None),
    ]
    check(
        series.top_words_per_minute,
        expected,
        cell_writes=writes,
        stop_words=[("the",), (None,), ("B",)],
    )


def test_trending_words_require_five_occurrences_and_previous_period(check):
    writes = counts(
        (T0, "old", 9),
        (T0, "", 1),
        (P1, "old", 10),
        (P1, "new", 5),
        (P1, "rare", 4),
        (P1, "", 6),
    )
    check(
        series.trending_words,
        [(P1, 1, "new", 5, 0, 2.0), (P1, 2, "old", 10, 9, 0.4)],
        cell_writes=writes,
    )


def test_burst_threshold_is_four_times_trailing_15_minute_mean(check):
    start_ms = T0 + 15 * MINUTE
    writes = counts(
        (T0, "a", 30),
        (T0, "b", 31),
        (start_ms, "a", 8),
        (start_ms, "b", 8),
        (start_ms + MINUTE, "a", 5),
    )
    check(
        series.word_bursts,
        [("a", start_ms, start_ms + MINUTE, 13, 8)],
        cell_writes=writes,
    )


def test_word_lifetimes_use_earliest_peak_and_span_hour_boundaries(check):
    writes = counts(
        (T0 - 2000, "a", 1), (T0, "a", 5), (B1, "a", 5), (M1, "a", 1), (T0, "b", 2)
    )
    expected = [
        ("a", T0 - 2000, M1, 4, 12, T0, 3, 58_000),
        ("b", T0, T0, 1, 2, T0, 1, None),
    ]
    check(series.word_lifetimes, expected, cell_writes=writes)


def test_drift_is_zero_for_equal_distributions_and_one_for_disjoint_vocabularies(check):
    writes = counts(
        (T0, "a", 1),
        (P1, "a", 7),
        (P2, "b", 1),
        (P2, "c", 1),
        (P2 + 20 * MINUTE, "a", 1),
    )
    expected = [
        (T0, 1, 1, 1, None),
        (P1, 1, 0, 1, 0.0),
        (P2, 2, 2, 3, 1.0),
        (P2 + 20 * MINUTE, 1, 0, 3, None),
    ]
    check(series.vocabulary_drift, expected, cell_writes=writes)


def test_correlation_skips_constant_negatively_correlated_and_rare_words(check):
    counts_by_word = {
        "w": (1, 2, 3, 4, 5),
        "twin": (2, 4, 6, 8, 10),
        "near": (2, 1, 3, 5, 4),
        "flat": (1,) * 5,
    }
    counts_by_word |= {"against": (5, 4, 3, 2, 1), "rare": (0, 2, 3, 4, 5)}
    writes = counts(
        *(
            (T0 + minute * MINUTE, word, n)
            for word, minute_counts in counts_by_word.items()
            for minute, n in enumerate(minute_counts)
        )
    )
    expected = [("w", 1, "twin", 1.0), ("w", 2, "near", 0.8)]
    check(
        series.word_series_correlation,
        expected,
        cell_writes=writes,
        watch_rules=[(1, "w", None, None)],
    )


def test_topic_keywords_exclude_words_at_baseline_frequency(check):
    expected = [("alerts", 1, "b", 1, math.log(2)), ("chat", 1, "a", 1, math.log(2))]
    check(
        language.topic_keywords,
        expected,
        messages=[make_message("a  both"), make_message("b both", topic="alerts")],
    )


def test_dominant_sender_requires_strict_majority(check):
    rows = [
        make_message("a " * 6 + "b " * 5 + "c " * 9),
        make_message("a " * 3 + "b " * 5, key=None),
        make_message("a", key=b""),
    ]
    check(language.dominant_senders, [(M1, "a", 10, "6B", 6, 2)], messages=rows)


def test_word_rank_on_three_node_path_graph(check):
    # The middle word's rank is 0.05 plus 0.85 times the sum of the endpoint ranks; the fixed point is 0.9 / 1.85.
    middle_rank = 0.9 / 1.85 + (1 / 3 - 0.9 / 1.85) * 0.85**20
    expected = [
        ("a", (1 - middle_rank) / 2, 1),
        ("b", middle_rank, 2),
        ("c", (1 - middle_rank) / 2, 1),
    ]
    check(
        language.word_rank,
        expected,
        messages=[make_message("a b b c"), make_message("alone")],
    )


def test_heartbeat_is_emitted_for_batches_without_messages_or_words(check, capsys):
    rows = [
        make_message(None),
        make_message("a a b", B1),
        make_message("  ", B1 + 4000),
        make_message("", B1 + 6000),
    ]
    expected = [
        (B1, 1, 0, 0, None),
        (B2, 1, 3, 2, 0),
        (B2 + 2000, 0, 0, 0, 2000),
        (B2 + 4000, 1, 0, 0, 4000),
    ]
    check(counting.batch_heartbeat, [*expected, (B2 + 6000, 1, 1, 1, 0)], messages=rows)
    printed_batch_times = [
        int(line.split()[1]) for line in capsys.readouterr().out.splitlines()
    ]
    assert printed_batch_times == list(range(B1, B2 + 6001, 2000))


def test_words_with_shared_contexts_are_neighbours_even_if_rare(spark, tmp_path):
    counts_by_template = {
        "my old {} needs fuel": {"car": 30, "auto": 20, "jalopy": 1},
        "a ripe {} tastes sweet": {"pear": 30, "fig": 9},
    }
    rows = [
        make_message(template.format(word))
        for template, word_counts in counts_by_template.items()
        for word, n in word_counts.items()
        for _ in range(n)
    ]
    rules = [
        (rule_id, word, None, None)
        for rule_id, word in enumerate(["car", "jalopy", "pear"])
    ]
    result_rows = collect_sorted_rows(
        language.word_neighbours(
            spark, make_data_dir(tmp_path, messages=[rows], watch_rules=[rules]), k=2
        )
    )
    neighbours = {
        watched_word: [row[2] for row in result_rows if row[0] == watched_word]
        for watched_word in ("car", "jalopy", "pear")
    }
    assert (set(neighbours["car"]), set(neighbours["jalopy"])) == (
        {"auto", "jalopy"},
        {"auto", "car"},
    )
    assert neighbours["pear"][0] == "fig"
