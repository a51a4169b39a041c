"""Tests that auto-compaction keeps the count job's write log small and its counts correct across failures."""

from unittest.mock import Mock

import pytest

from tests.support import (
    T0,
    add_files,
    make_data_dir,
    make_message,
    physical_plan,
    collect_sorted_rows,
)
from wordtide.functions.clock import BATCH_MS
from wordtide.operators.cells import decode_cells
from wordtide.sources.replay import stream_files
from wordtide.sources.tables import MESSAGES
from wordtide.store.cell_files import ConcurrentRewriteError
from wordtide.store.cell_store import CellStore
from wordtide.streaming.counting import CountJob
from wordtide.streaming.launch import create_count_job, parse_job_arguments
from wordtide.streaming.recovery import fail_after_write

ROW_KEY = f"{T0 + BATCH_MS} ms"


def make_count_job(spark, tmp_path, compact_every: int) -> CountJob:
    messages = stream_files(
        spark, MESSAGES.path(f"{tmp_path}/data"), MESSAGES.schema, files_per_trigger=1
    )
    store = CellStore.create(spark, f"{tmp_path}/store")
    return CountJob(
        messages, store, f"{tmp_path}/job", show=None, compact_every=compact_every
    )


def test_failure_after_compaction_does_not_double_count_and_log_stays_small(
    spark, tmp_path
):
    make_data_dir(
        tmp_path / "data", messages=[[make_message("a b")], [make_message("a c")]]
    )
    assert fail_after_write(make_count_job(spark, tmp_path, 2), trigger_id=1)
    stored_df = decode_cells(make_count_job(spark, tmp_path, 2).run())
    assert collect_sorted_rows(stored_df) == [
        (ROW_KEY, "a", 2),
        (ROW_KEY, "b", 1),
        (ROW_KEY, "c", 1),
    ]
    assert "Exchange" not in physical_plan(stored_df)

    add_files(tmp_path / "data", MESSAGES, [make_message("b")])
    job = make_count_job(spark, tmp_path, 2)
    assert collect_sorted_rows(decode_cells(job.run())) == [
        (ROW_KEY, "a", 2),
        (ROW_KEY, "b", 2),
        (ROW_KEY, "c", 1),
    ]
    assert collect_sorted_rows(decode_cells(job.store.log.read())) == [
        (ROW_KEY, "b", 2)
    ]


def test_job_continues_after_concurrent_compaction_conflict(
    spark, tmp_path, monkeypatch
):
    archive_path = MESSAGES.path(
        make_data_dir(tmp_path / "data", messages=[[make_message("a")]])
    )
    CellStore.create(spark, f"{tmp_path}/store")
    monkeypatch.setattr(
        CellStore, "rewrite", mock_rewrite := Mock(side_effect=ConcurrentRewriteError)
    )
    argv = [
        archive_path,
        "chat",
        "PLAINTEXT",
        "group",
        "--store",
        f"{tmp_path}/store",
        "--compact-every",
        "1",
        "--quiet",
    ]
    assert collect_sorted_rows(
        decode_cells(create_count_job(spark, parse_job_arguments(argv)).run())
    ) == [(ROW_KEY, "a", 1)]
    mock_rewrite.assert_called_once()


def test_rejects_zero_compaction_interval(spark, tmp_path):
    make_data_dir(tmp_path / "data")
    with pytest.raises(ValueError, match="one trigger apart"):
        make_count_job(spark, tmp_path, 0)
