"""Tests that skew handling preserves results and that physical plans do not regress."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    T0,
    add_files,
    assert_matches_statement,
    cell_write,
    make_df,
    make_data_dir,
    make_message,
    physical_plan,
    recorded,
    collect_sorted_rows,
    sample_data_dir,
    small,
)
from wordtide.operators.cells import scan, counts_from_writes
from wordtide.operators.ordered import with_running_aggregates
from wordtide.operators.word_graph import find_connected_components, rank_words
from wordtide.plans import counting, language, log, series, store
from wordtide.sources.replay import replay
from wordtide.sources.tables import (
    CELL_WRITES,
    CONSUMER_GROUPS,
    MESSAGES,
    OFFSET_COMMITS,
    TOPICS,
)
from wordtide.store import workspace
from wordtide.store.cell_store import CellStore
from wordtide.store.period_log import TimePartitionedLog, Span
from wordtide.streaming.archive import ArchiveJob
from wordtide.streaming.commit_delay import CommitDelayJob
from wordtide.streaming.counting import CountJob
from wordtide.streaming.preview import PreviewJob
from wordtide.streaming.retraction import CompactedCountsJob


@pytest.mark.parametrize(
    ("descending", "include_current"), [(False, True), (True, True), (False, False)]
)
def test_blockwise_running_aggregates_match_single_window(
    spark, descending, include_current
):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), i, rng.choice([None, -2, 1, 5]))
        for i in range(-50, 300, 3)
    ]
    df = small(spark, "key string, at long, n long", rows)
    key_window = Window.partitionBy("key").orderBy(F.desc("at") if descending else "at")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    options = {"descending": descending, "include_current": include_current}
    blockwise_df = with_running_aggregates(
        df,
        ["key"],
        ["at"],
        F.floor(F.col("at") / 20),
        **options,
        total=(F.sum, "n"),
        low=(F.min, "n"),
    )
    assert collect_sorted_rows(blockwise_df) == collect_sorted_rows(
        df.select("*", F.sum("n").over(running_window), F.min("n").over(running_window))
    )


def test_wide_row_with_common_word_prefix_is_numbered_across_tasks(spark, as_if_large):
    words = [f"request-{i:04}" for i in range(500)]
    writes_df = make_df(
        spark,
        CELL_WRITES,
        [cell_write(i, word, 1) for i, word in enumerate(reversed(words))],
    )
    scanned_df = scan(writes_df, 1)
    assert len(scanned_df.inputFiles()) > 1
    assert collect_sorted_rows(scanned_df.select("pos", "word")) == list(
        enumerate(words, 1)
    )


def test_collocations_use_skew_join_for_hot_word(spark, as_if_large, tmp_path):
    data_dir = make_data_dir(
        tmp_path, messages=[[make_message(f"a w{i}") for i in range(5_000)] * 5]
    )
    pairs_df = language.collocations(spark, data_dir)
    assert len(pairs_df.collect()) == 5_000
    assert "skew=true" in physical_plan(pairs_df)


def test_splitting_hub_edges_preserves_ranks(spark, awkward_dir):
    assert_matches_statement(
        rank_words(MESSAGES.read(spark, awkward_dir), links_per_slice=7),
        "word_rank",
        awkward_dir,
    )


def test_each_long_chain_forms_one_connected_component(spark):
    edges = [
        (f"{prefix}{i}", f"{prefix}{i + 1}") for prefix in "ab" for i in range(200)
    ]
    members_df = find_connected_components(
        small(spark, "word_a string, word_b string", edges)
    )
    chain_id = F.left("word", F.lit(1))
    components_df = members_df.groupBy("component").agg(
        F.min(chain_id), F.max(chain_id), F.count("*")
    )
    assert collect_sorted_rows(components_df.drop("component")) == [
        ("a", "a", 201),
        ("b", "b", 201),
    ]


def test_frequent_word_sets_are_capped_at_four_words(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path, messages=[[make_message(" ".join(f"w{i}" for i in range(30)))] * 10]
    )
    sizes_df = (
        language.frequent_word_sets(spark, data_dir)
        .groupBy("set_size", "support")
        .count()
    )
    assert collect_sorted_rows(sizes_df) == [
        (2, 10, 435),
        (3, 10, 4_060),
        (4, 10, 27_405),
    ]


def test_word_count_prunes_columns_and_shuffles_only_partial_counts(spark):
    plan = physical_plan(counting.word_count(spark, sample_data_dir("sf0.001")))
    assert len(re.findall("Exchange", plan)) == 1
    assert re.search(r"Exchange .*\n.*partial_count", plan)
    assert "ReadSchema: struct<msg_value:binary,arrival_time:timestamp>" in plan
    assert "Python" not in plan


def test_joining_recount_to_stored_cells_adds_no_shuffle(
    spark, as_if_large, awkward_dir, tmp_path
):
    cell_store = CellStore.create(spark, str(tmp_path))
    cell_store.put(CELL_WRITES.read(spark, awkward_dir))
    joined_df = counting.word_count(spark, awkward_dir).join(
        cell_store.cells_by_word(), ["batch_time_ms", "word"], "left"
    )
    assert len(re.findall("Exchange", physical_plan(joined_df))) == 2


@pytest.mark.parametrize(("last_ms", "shuffled"), [(10, False), (11, True)])
def test_write_shuffles_only_when_rows_span_many_periods(
    spark, tmp_path, last_ms, shuffled
):
    table = TimePartitionedLog(spark, str(tmp_path), "t bigint", "t", period_ms=10)
    assert (
        "Exchange"
        in physical_plan(
            table.filed(spark.range(last_ms + 1).toDF("t"), Span(0, last_ms))
        )
    ) == shuffled


def test_topic_filter_is_pushed_down_to_file_scan(spark):
    assert "PushedFilters: [In(topic" in physical_plan(
        counting.topic_subscribe(spark, sample_data_dir("sf0.001"))
    )


def test_top_words_applies_group_limit_before_shuffle(spark):
    plan = physical_plan(series.top_words_per_minute(spark, sample_data_dir("sf0.001")))
    assert re.search("WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        log.consumer_lag_history,
        log.offsets_for_times,
        log.recounted_words,
        series.watched_word_series,
        store.bulk_row_scans,
        store.word_range_totals,
    ],
)
def test_range_queries_avoid_nested_loop_joins(spark, job):
    assert not re.search(
        "NestedLoop|Cartesian", physical_plan(job(spark, sample_data_dir("sf0.001")))
    )


def get_scanned_partitions(dfs, table_name: str) -> set[str]:
    return {
        Path(file).parent.name
        for df in dfs
        for file in df.inputFiles()
        if f"/{table_name}/" in file
    }


def make_per_minute_data(tmp_path, **tables) -> str:
    """Create a data directory with one message per minute for 50 minutes, each from a distinct sender."""
    rows = [
        make_message(
            f"w{minute}", T0 + minute * 60_000, offset=minute, key=bytes([minute])
        )
        for minute in range(50)
    ]
    return make_data_dir(tmp_path / "data", messages=[rows], **tables)


@pytest.mark.parametrize("table_name", ["test_counts", "leading", "archive"])
def test_late_row_scans_only_affected_partitions(
    spark, tmp_path, monkeypatch, table_name
):
    hourly_messages = [
        make_message("a", T0 + hour * 3_600_000, offset=hour) for hour in range(4)
    ]
    data_dir = make_data_dir(tmp_path / "data", messages=[hourly_messages])
    stream = replay(spark, MESSAGES, data_dir)
    job_dir = f"{tmp_path}/job"
    job = {
        "test_counts": lambda: CountJob(
            stream, CellStore.create(spark, job_dir), job_dir, show=None
        ),
        "leading": lambda: PreviewJob(stream, job_dir),
        "archive": lambda: ArchiveJob(stream, job_dir),
    }[table_name]()
    job.run()
    add_files(
        tmp_path / "data",
        MESSAGES,
        [make_message("a", hourly_messages[-1][-1], offset=8)],
    )
    job.run()
    add_files(
        tmp_path / "data",
        MESSAGES,
        [hourly_messages[0], make_message("a", hourly_messages[-1][-1], offset=9)],
    )
    with recorded(monkeypatch, TimePartitionedLog, "read") as read_dfs:
        job.start().awaitTermination()
    assert get_scanned_partitions(read_dfs, table_name) == {
        f"period_start_ms={row[-1]}"
        for row in (hourly_messages[0], hourly_messages[-1])
    }


def test_late_row_recomputes_commit_delays_only_for_affected_minutes(
    spark, tmp_path, monkeypatch
):
    data_dir = make_per_minute_data(tmp_path, consumer_groups=[[("g", "chat", None)]])
    streams = (replay(spark, table, data_dir) for table in (MESSAGES, OFFSET_COMMITS))
    job = CommitDelayJob(
        *streams, CONSUMER_GROUPS.read(spark, data_dir), f"{tmp_path}/job"
    )
    job.run()
    add_files(
        tmp_path / "data",
        MESSAGES,
        [
            make_message("late", offset=60),
            make_message("now", T0 + 49 * 60_000, offset=61),
        ],
    )
    with recorded(monkeypatch, TimePartitionedLog, "read") as read_dfs:
        job.start().awaitTermination()
    assert get_scanned_partitions(read_dfs, "arrivals") == {
        f"period_start_ms={T0}",
        f"period_start_ms={T0 + 40 * 60_000}",
    }
    rewritten_df = job.delays._log().read().filter("version = 1")
    assert collect_sorted_rows(rewritten_df["minute_end_ms", "n_records"]) == [
        (T0 + 60_000, 2),
        (T0 + 50 * 60_000, 2),
    ]


def test_replacing_values_does_not_read_stored_files(spark, tmp_path, monkeypatch):
    data_dir = make_per_minute_data(tmp_path, topics=[[("chat", "compact", None)]])
    job = CompactedCountsJob(
        replay(spark, MESSAGES, data_dir),
        TOPICS.read(spark, data_dir),
        f"{tmp_path}/job",
    )
    assert job.run().count() == 50
    add_files(
        tmp_path / "data", MESSAGES, [make_message("w8", offset=60, key=bytes([7]))]
    )
    with recorded(monkeypatch, TimePartitionedLog, "read") as read_dfs:
        query = job.start()
        query.awaitTermination()
    assert read_dfs == []
    assert sorted(
        state["numRowsUpdated"] for state in query.lastProgress["stateOperators"]
    ) == [1, 2]
    assert collect_sorted_rows(job.result().filter("word IN ('w7', 'w8')")) == [
        ("chat", "w8", 2, 2)
    ]


@pytest.mark.parametrize(
    ("job", "n_scans"),
    [
        (log.consumer_lag_history, 2),
        (log.offset_gaps, 1),
        (log.deduplicated_word_count, 1),
    ],
)
def test_jobs_avoid_redundant_message_scans(spark, monkeypatch, job, n_scans):
    dfs = []
    original_write_table = workspace.write_table
    monkeypatch.setattr(
        workspace,
        "write_table",
        lambda df, path: dfs.append(df) or original_write_table(df, path),
    )
    dfs.append(job(spark, sample_data_dir("sf0.001")))
    assert sum(physical_plan(df).count("/messages.parquet") for df in dfs) == n_scans


def test_stored_counts_are_resolved_without_sorting(spark):
    plan = physical_plan(
        counts_from_writes(CELL_WRITES.read(spark, sample_data_dir("sf0.001")))
    )
    assert "HashAggregate" in plan
    assert "Sort" not in plan
