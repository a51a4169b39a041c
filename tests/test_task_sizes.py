"""Task count, not task size, grows with the input, and large tables avoid unnecessary shuffles."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_matches_statement,
    cell_write,
    make_df,
    make_data_dir,
    make_message,
    physical_plan,
    collect_sorted_rows,
)
from wordtide.models.themes import compute_block_count
from wordtide.operators.cells import decode_cells
from wordtide.plans import counting, language, log
from wordtide.plans.store import sender_erasure
from wordtide.sources.tables import CELL_WRITES, MESSAGES
from wordtide.store import workspace
from wordtide.store.cell_store import CellStore
from wordtide.streaming.counting import CountJob


@pytest.fixture
def data_dir(tmp_path):
    texts = [f"a w{i % 7} b w{i % 11} a id{i}" for i in range(200)]
    rows = [
        make_message(text, offset=i, key=b"other" if i % 4 == 0 else b"k")
        for i, text in enumerate(texts)
    ]
    return make_data_dir(
        tmp_path / "data",
        messages=[rows],
        watch_rules=[[(1, "w0", None, 1), (2, "a", None, 1)]],
    )


@pytest.fixture
def n_tasks(spark, data_dir, tmp_path, monkeypatch):
    """Lower the bytes per task so that the messages need more tasks than there are cores or shuffle partitions."""
    task_count = spark.sparkContext.defaultParallelism + 5
    total_bytes = sum(
        file.stat().st_size
        for file in (tmp_path / MESSAGES.path(data_dir)).glob("*.parquet")
    )
    monkeypatch.setattr(workspace, "TEXT_BYTES_PER_TASK", total_bytes // task_count + 1)
    return task_count


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of each Parquet write, in write order."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def assert_shuffle_partition_count(n_tasks: int, plan: str) -> None:
    assert f"RoundRobinPartitioning({n_tasks})" in plan
    assert set(re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)) == {str(n_tasks)}


@pytest.mark.parametrize("common_meetings", [0, 100])
def test_word_neighbours_are_independent_of_common_word_threshold(
    spark, data_dir, monkeypatch, common_meetings
):
    monkeypatch.setattr("wordtide.operators.language.COMMON_MEETINGS", common_meetings)
    neighbours_df = language.word_neighbours(spark, data_dir)
    # Products for rare words are fully aggregated in the task that computes them, with no shuffle.
    assert re.search(
        r"HashAggregate.*watched_word.*\n.*HashAggregate.*partial_sum",
        physical_plan(neighbours_df),
    )
    assert_matches_statement(neighbours_df, "word_neighbours", data_dir)


def test_word_postings_scales_partitions_with_input_size(
    spark, data_dir, n_tasks, written
):
    assert_matches_statement(
        log.word_postings(spark, data_dir), "word_postings", data_dir
    )
    assert (
        re.findall(r"hashpartitioning\(.*, (\d+)\)", written[0]) == [str(n_tasks)] * 2
    )


@pytest.fixture
def store(spark, tmp_path):
    """Create a store with three base cells and a write log with an update, a stale write and an insert."""
    store = CellStore.create(spark, f"{tmp_path}/store")
    store.load(make_df(spark, CELL_WRITES, [cell_write(1, word, 1) for word in "abc"]))
    store.put(
        make_df(
            spark,
            CELL_WRITES,
            [
                *[cell_write(2, "a", 2)] * 2,
                cell_write(0, "b", 9),
                cell_write(3, "d", 3),
            ],
        )
    )
    return store


def test_compaction_shuffles_and_sorts_once(store, written, monkeypatch):
    monkeypatch.setattr("wordtide.store.cell_files.FILE_CELLS", 3)
    store.rewrite()
    assert re.findall(r"- (Exchange|Sort|Window|InMemoryTableScan) ", written[-1]) == [
        "Window",
        "Sort",
        "Exchange",
    ]
    assert collect_sorted_rows(decode_cells(store.writes())["word", "n"]) == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("d", 3),
    ]


def test_messages_are_shuffled_once_for_archiving_and_never_for_erasure(
    spark, data_dir, written
):
    result_df = sender_erasure(spark, data_dir, "other")
    assert collect_sorted_rows(
        result_df.filter("word IN ('a', 'id0')").drop("row_key")
    ) == [("a", 400, 300), ("id0", 1, None)]
    archive_plan, erasure_plan = (plan for plan in written if "record_time" in plan)
    assert (archive_plan.count("- Exchange"), erasure_plan.count("- Exchange")) == (
        1,
        0,
    )


def test_read_shuffles_base_cells_once(store, as_if_large):
    cells_df = store.cells()
    assert len(cells_df.collect()) == 4
    assert physical_plan(cells_df).count("ReusedExchange") == 2


def test_replayed_micro_batch_writes_no_duplicate_cells(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path / "data",
        messages=[[make_message("a b")], [make_message("a c")], [make_message("d")]],
    )
    counts_df = counting.stream_resume_compacted(spark, data_dir, f"{tmp_path}/job")
    assert collect_sorted_rows(counts_df["word", "n"]) == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("d", 1),
    ]
    assert CellStore.open(spark, f"{tmp_path}/job").writes().count() == 4


def test_phrase_counts_scales_partitions_with_input_size(
    spark, data_dir, n_tasks, written
):
    assert_matches_statement(
        language.phrase_counts(spark, data_dir), "phrase_counts", data_dir
    )
    assert_shuffle_partition_count(n_tasks, written[0])


def test_theme_blocks_fill_cores_then_grow_in_size_then_in_count():
    assert [
        compute_block_count(n_terms, 10, 4) for n_terms in (1, 30, 50, 240, 241, 24_000)
    ] == [1, 3, 4, 4, 8, 400]


def test_dominant_senders_scales_partitions_with_input_size(
    spark, data_dir, n_tasks, written
):
    assert_matches_statement(
        language.dominant_senders(spark, data_dir), "dominant_senders", data_dir
    )
    assert_shuffle_partition_count(n_tasks, written[0])


def test_collocations_scales_partitions_and_preserves_session_config(
    spark, data_dir, n_tasks, written
):
    original_conf = spark.conf.getAll
    assert_matches_statement(
        language.collocations(spark, data_dir), "collocations", data_dir
    )
    assert_shuffle_partition_count(n_tasks, written[0])
    assert spark.conf.getAll == original_conf


def test_writes_are_sorted_by_numeric_cell_key(store):
    assert set(
        re.findall(r"SortAggregate\(key=\[(\w+)#", physical_plan(store.cells()))
    ) == {"place"}
    assert collect_sorted_rows(decode_cells(store.cells())["word", "n"]) == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("d", 3),
    ]


def test_count_job_limits_input_partition_size(spark, tmp_path, monkeypatch):
    data_dir = make_data_dir(
        tmp_path,
        messages=[[make_message("a")]],
        consumer_groups=[[("g", "chat", None)]],
    )
    conf_key = "spark.sql.files.maxPartitionBytes"
    observed_values = []
    monkeypatch.setattr(
        CountJob,
        "process",
        lambda _, batch_df, __: observed_values.append(
            batch_df.sparkSession.conf.get(conf_key)
        ),
    )
    counting.group_word_counts(spark, data_dir)
    assert (observed_values, spark.conf.get(conf_key, None)) == (["16m"], None)


def test_topic_word_totals_scales_partitions_with_input_size(
    spark, data_dir, n_tasks, written
):
    assert_matches_statement(
        language.topic_word_totals(spark, data_dir), "topic_word_totals", data_dir
    )
    assert f"RoundRobinPartitioning({n_tasks})" in written[0]
    assert (
        min(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", written[0])))
        >= n_tasks
    )


def test_word_rank_edge_partition_count_matches_default_parallelism(
    spark, data_dir, written
):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 211)
    try:
        language.word_rank(spark, data_dir, iterations=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    partition_counts = re.findall(
        r"hashpartitioning\(source#\w+, slice#\w+, (\d+)\)", written[-1]
    )
    assert set(partition_counts) == {str(spark.sparkContext.defaultParallelism)}
