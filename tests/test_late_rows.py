"""Tests that a trigger with late data reads only the affected batches from the store, not their entire periods."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    T0,
    add_files,
    cell_write,
    make_df,
    make_data_dir,
    make_message,
    recorded,
    collect_sorted_rows,
    rows_scanned,
    small,
)
from wordtide.functions.clock import BATCH_MS, HOUR_MS
from wordtide.operators.cells import decode_cells
from wordtide.sources.replay import stream_files
from wordtide.sources.tables import CELL_WRITES, MESSAGES
from wordtide.store.cell_files import CellFiles
from wordtide.store.cell_store import CellStore
from wordtide.store.period_log import MAX_RUNS, PAGE_ROWS, Span
from wordtide.streaming.counting import CountJob


def make_count_job(spark, tmp_path) -> CountJob:
    messages_df = stream_files(
        spark, MESSAGES.path(f"{tmp_path}/data"), MESSAGES.schema, files_per_trigger=1
    )
    return CountJob(
        messages_df,
        CellStore.create(spark, f"{tmp_path}/store"),
        f"{tmp_path}/job",
        show=None,
    )


@pytest.mark.parametrize("compacted", [False, True])
def test_late_rows_scan_only_pages_of_affected_batches(
    spark, tmp_path, monkeypatch, compacted
):
    line = " ".join(f"w{i}" for i in range(PAGE_ROWS))
    make_data_dir(
        tmp_path / "data",
        messages=[[make_message(line, T0 + batch * BATCH_MS) for batch in range(100)]],
    )
    make_count_job(spark, tmp_path).start().awaitTermination()
    job = make_count_job(spark, tmp_path)
    if compacted:
        job.store.rewrite()
    add_files(
        tmp_path / "data",
        MESSAGES,
        [make_message("w5", T0 + batch * BATCH_MS) for batch in (3, 80, 150)],
    )
    with recorded(monkeypatch, CellStore, "counts_written_by") as lookup_dfs:
        stored_df = decode_cells(job.run())
    assert collect_sorted_rows(stored_df.filter("n > 1")) == [
        (f"{T0 + batch * BATCH_MS} ms", "w5", 2) for batch in (4, 81)
    ]
    # A page-sized batch can span two Parquet pages.
    assert 2 * PAGE_ROWS <= sum(map(rows_scanned, lookup_dfs)) <= 4 * PAGE_ROWS


def test_high_water_mark_lookup_reads_only_latest_periods(spark, tmp_path, monkeypatch):
    store = CellStore.create(spark, str(tmp_path))
    hours = [T0 + hour * HOUR_MS for hour in range(12)]
    store.write(
        make_df(
            spark,
            CELL_WRITES,
            [cell_write(0, "a", 1, batch=hour) for hour in hours[:10]],
        ),
        "job",
        0,
    )
    store.put(
        make_df(
            spark,
            CELL_WRITES,
            [cell_write(1, "a", 1, batch=hour) for hour in [5, *hours[10:]]],
        )
    )
    with recorded(monkeypatch, CellFiles, "read") as read_dfs:
        assert store.reached_by("job", T0) == hours[9]
    assert max(len(df.inputFiles()) for df in read_dfs) == 4
    assert store.reached_by("job", hours[10]) == hours[10] - 1


def test_late_rows_update_batches_with_non_13_digit_keys(spark, tmp_path):
    times = [-4_000, 0, T0, 10**13]
    make_data_dir(
        tmp_path / "data", messages=[[make_message("a", time) for time in times]]
    )
    make_count_job(spark, tmp_path).start().awaitTermination()
    for late_times in (times[3:], times[:2]):
        add_files(
            tmp_path / "data",
            MESSAGES,
            [make_message("a", time) for time in late_times],
        )
        stored_df = decode_cells(make_count_job(spark, tmp_path).run())
    assert collect_sorted_rows(stored_df) == sorted(
        (f"{time + BATCH_MS} ms", "a", 1 if time == T0 else 2) for time in times
    )


@pytest.mark.parametrize("n_runs", [1, MAX_RUNS, MAX_RUNS + 2])
def test_span_filter_matches_batches_and_merges_closest_ranges_above_max_runs(
    spark, n_runs
):
    batches = [
        start + step
        for start in (run * (run + 5) // 2 - 40 for run in range(n_runs))
        for step in (0, 1)
    ]
    span = Span.of_batches(
        small(spark, "t long", [(batch * BATCH_MS,) for batch in batches]), F.col("t")
    )
    all_batches_df = spark.range(-100, 3_000).withColumn("t", F.col("id") * BATCH_MS)
    gap_batches = [-38, -35, -34] if n_runs > MAX_RUNS else []
    assert [
        batch
        for batch, _ in collect_sorted_rows(all_batches_df.filter(span.holds("t")))
    ] == sorted(batches + gap_batches)
    assert [
        batch
        for batch, _ in collect_sorted_rows(
            all_batches_df.filter(span.until(-76_000).holds("t"))
        )
    ] == [-40, -39]
