"""Tests for the streaming jobs' output tables between triggers and after a trigger is replayed."""

import math
from pathlib import Path

import pytest

from tests.support import (
    T0,
    add_files,
    assert_matches_statement,
    cell_write,
    make_df,
    make_data_dir,
    make_message,
    collect_sorted_rows,
)
from wordtide.sources.replay import replay, replay_in_parts
from wordtide.sources.tables import (
    CELL_WRITES,
    CONSUMER_GROUPS,
    MESSAGES,
    OFFSET_COMMITS,
    TOPICS,
    WATCH_RULES,
)
from wordtide.streaming.activity import NewWordsJob, SenderSessionsJob, WatchAlertsJob
from wordtide.streaming.archive import ArchiveJob, summarize_archive
from wordtide.streaming.commit_delay import CommitDelayJob
from wordtide.streaming.preview import PreviewJob
from wordtide.streaming.recovery import fail_after_write
from wordtide.streaming.retraction import CompactedCountsJob, StoreRollupJob
from wordtide.streaming.totals import DecayedScoreJob, RunningTotalsJob
from wordtide.streaming.windows import EventTimeJob, SlidingWindowJob

MINUTE = 60_000


class IncrementalFileSource:
    """A streaming file source that adds one input file before each job run."""

    def __init__(self, spark, tmp_path, table=MESSAGES):
        self.table = table
        self.data_dir = Path(make_data_dir(tmp_path / "data", **{table.name: []}))
        self.stream = replay(spark, table, str(self.data_dir))
        self.folder = f"{tmp_path}/job"

    def run(self, job, *rows):
        add_files(self.data_dir, self.table, rows)
        return collect_sorted_rows(job.run())


JOBS_BY_STATEMENT = {
    "batch_preview": lambda read_stream, read_table, job_dir: PreviewJob(
        read_stream(MESSAGES), job_dir
    ),
    "stream_record_time_counts": lambda read_stream, read_table, job_dir: EventTimeJob(
        read_stream(MESSAGES), job_dir
    ),
    "stream_sliding_counts": lambda read_stream, read_table, job_dir: SlidingWindowJob(
        read_stream(MESSAGES), job_dir
    ),
    "stream_decayed_counts": lambda read_stream, read_table, job_dir: DecayedScoreJob(
        read_stream(MESSAGES), job_dir
    ),
    "stream_new_words": lambda read_stream, read_table, job_dir: NewWordsJob(
        read_stream(MESSAGES), job_dir
    ),
    "stream_sender_sessions": lambda read_stream, read_table, job_dir: SenderSessionsJob(
        read_stream(MESSAGES), job_dir
    ),
    "stream_running_totals": lambda read_stream, read_table, job_dir: RunningTotalsJob(
        read_stream(MESSAGES), job_dir
    ),
    "stream_store_rollup": lambda read_stream, read_table, job_dir: StoreRollupJob(
        read_stream(CELL_WRITES), job_dir
    ),
    "stream_watch_alerts": lambda read_stream, read_table, job_dir: WatchAlertsJob(
        read_stream(MESSAGES), read_table(WATCH_RULES), job_dir
    ),
    "stream_compacted_counts": lambda read_stream, read_table, job_dir: CompactedCountsJob(
        read_stream(MESSAGES), read_table(TOPICS), job_dir
    ),
    "stream_commit_delay": lambda read_stream, read_table, job_dir: CommitDelayJob(
        read_stream(MESSAGES),
        read_stream(OFFSET_COMMITS),
        read_table(CONSUMER_GROUPS),
        job_dir,
    ),
}


@pytest.mark.parametrize("name", JOBS_BY_STATEMENT)
def test_result_is_unaffected_by_out_of_order_input_and_failure(
    spark, awkward_dir, tmp_path, name
):
    job = JOBS_BY_STATEMENT[name](
        lambda table: replay_in_parts(spark, table, awkward_dir, str(tmp_path), 3),
        lambda table: table.read(spark, awkward_dir),
        str(tmp_path),
    )
    assert fail_after_write(job, 1)
    assert_matches_statement(job.run(), name, awkward_dir)


def test_archive_is_unaffected_by_failure(spark, awkward_dir, tmp_path):
    job = ArchiveJob(
        replay_in_parts(spark, MESSAGES, awkward_dir, str(tmp_path), 3), str(tmp_path)
    )
    assert fail_after_write(job, 1)
    assert_matches_statement(
        summarize_archive(job.run()), "message_archive", awkward_dir
    )


def test_late_row_merges_two_sessions(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path)
    job = SenderSessionsJob(source.stream, source.folder)
    assert (
        len(source.run(job, make_message("a b"), make_message(None, T0 + MINUTE))) == 2
    )
    assert source.run(job, make_message("c", T0 + 30_000)) == [
        ("6B", T0, T0 + MINUTE, 3, 3)
    ]


def test_late_rows_merge_two_alerts_when_gap_minute_reaches_threshold(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path)
    job = WatchAlertsJob(
        source.stream, make_df(spark, WATCH_RULES, [(1, "a", None, 2)]), source.folder
    )
    assert (
        len(
            source.run(
                job,
                make_message("a a"),
                make_message("a", T0 + MINUTE),
                make_message("a a", T0 + 2 * MINUTE),
            )
        )
        == 2
    )
    assert source.run(job, make_message("a", T0 + MINUTE), make_message("a")) == [
        (1, T0 + MINUTE, T0 + 3 * MINUTE, 7, 3)
    ]


def test_tombstone_retracts_counts_and_stale_update_is_ignored(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path)
    job = CompactedCountsJob(
        source.stream,
        make_df(spark, TOPICS, [("chat", "compact", None)]),
        source.folder,
    )
    initial_messages = make_message("a a b", offset=1), make_message(
        "a", offset=2, key=b""
    )
    assert source.run(job, *initial_messages) == [
        ("chat", "a", 3, 2),
        ("chat", "b", 1, 1),
    ]
    assert source.run(job, make_message(None, offset=5)) == [("chat", "a", 1, 1)]
    assert source.run(job, make_message("b", offset=4)) == [("chat", "a", 1, 1)]


def test_newer_invalid_write_removes_cell_from_rollup(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path, CELL_WRITES)
    job = StoreRollupJob(source.stream, source.folder)
    assert source.run(job, cell_write(1, "a", 5), cell_write(2, "b", 5)) == [
        (T0, "a", 5, 1),
        (T0, "b", 5, 1),
    ]
    assert source.run(job, cell_write(3, "a", 0), cell_write(4, "b", 2)) == [
        (T0, "b", 2, 1)
    ]


def test_quarantined_rows_are_written_once_with_reason(spark, tmp_path):
    event_times = [T0 - MINUTE - 1, T0 + MINUTE + 1, None, T0 + MINUTE]
    data_dir = make_data_dir(
        tmp_path,
        messages=[
            [
                make_message("a", offset=i, record_time=event_time)
                for i, event_time in enumerate(event_times)
            ]
        ],
    )
    job = EventTimeJob(replay(spark, MESSAGES, data_dir), f"{tmp_path}/job")
    assert fail_after_write(job, 0)
    assert collect_sorted_rows(job.run()) == [(T0 + MINUTE + 2000, "a", 1)]
    quarantined_df = spark.read.parquet(job.set_aside.path).select(
        "msg_offset", "reason"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (0, "late"),
        (1, "early"),
        (2, "undated"),
    ]


def test_archive_is_partitioned_by_topic_and_hour_and_drops_late_duplicate(
    spark, tmp_path
):
    source = IncrementalFileSource(spark, tmp_path)
    job = ArchiveJob(source.stream, source.folder)
    first_message = make_message(None, key=None)
    next_day_message = make_message("b", T0 + 24 * 60 * MINUTE, topic="alerts")
    source.run(job, first_message, next_day_message)
    assert source.run(job, first_message) == collect_sorted_rows(
        make_df(spark, MESSAGES, [first_message, next_day_message])
    )
    archive_path = Path(source.folder, "archive")
    partitions = {
        path.parent.relative_to(archive_path).as_posix()
        for path in archive_path.glob("*/*/*.parquet")
    }
    assert partitions == {
        f"topic=chat/period_start_ms={T0}",
        f"topic=alerts/period_start_ms={next_day_message[-1]}",
    }


def test_decayed_scores_stay_finite_over_years(spark, tmp_path):
    source = IncrementalFileSource(spark, tmp_path)
    two_years_later = T0 + 2 * 365 * 24 * 60 * MINUTE
    rows = [
        make_message("old both"),
        make_message("both", two_years_later),
        make_message("new", two_years_later + 5 * MINUTE),
    ]
    scores = {
        word: score
        for word, _, score in source.run(
            DecayedScoreJob(source.stream, source.folder), *rows
        )
    }
    assert scores.keys() == {"old", "both", "new"}
    assert all(
        math.isclose(scores[word], score)
        for word, score in {"old": 0, "both": 0.5, "new": 1}.items()
    )
