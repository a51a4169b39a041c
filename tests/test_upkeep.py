"""Tests for compaction and erasure: resulting file contents and recovery from partial failures."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    T0,
    add_files,
    assert_matches_statement,
    cell_write,
    make_df,
    make_data_dir,
    make_message,
    collect_sorted_rows,
    sample_data_dir,
)
from wordtide import cli
from wordtide.operators import cells, erasure, store_audit, store_upkeep, words
from wordtide.plans import store as store_jobs
from wordtide.sources.replay import stream_files
from wordtide.sources.tables import CELL_WRITES, MESSAGES
from wordtide.store.archive import MessageArchive
from wordtide.store.cell_store import CellStore
from wordtide.store.filesystem import Folder
from wordtide.streaming.archive import ArchiveJob
from wordtide.streaming.counting import CountJob
from wordtide.streaming.recovery import fail_after_write

ROW_KEY = f"{T0 + 2000} ms"


class SimulatedCrash(Exception):
    pass


def crash_on_nth_remove(crash_on_call: int, remove_files):
    """Wrap `remove_files` so that the given call deletes only one file and then raises `SimulatedCrash`."""
    call_numbers = iter(range(1, crash_on_call + 1))

    def remove_or_crash(files):
        if next(call_numbers) < crash_on_call:
            return remove_files(files)
        remove_files(files[-1:])
        raise SimulatedCrash

    return remove_or_crash


@pytest.fixture
def own(spark, tmp_path):
    """Return a new directory, an empty store in it, and a callback that deletes files from it."""
    root = f"{tmp_path}/own folder"
    remove_files = Folder(spark, root).make_own()
    return root, CellStore.create(spark, root), remove_files


def make_count_job(spark, tmp_path, store, message_batches):
    source_path = MESSAGES.path(
        make_data_dir(tmp_path / "data", messages=message_batches)
    )
    return CountJob(
        stream_files(spark, source_path, MESSAGES.schema, 1),
        store,
        f"{tmp_path}/job",
        show=None,
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_compaction_keeps_latest_write_per_cell_and_reduces_file_count(
    spark, awkward_dir, tmp_path, data
):
    data_dir = sample_data_dir("sf0.01") if data == "sample" else awkward_dir
    compacted_df = store_jobs.store_compaction(
        spark, data_dir, output=f"{tmp_path}/store"
    )
    assert_matches_statement(
        compacted_df.drop("files_before", "files_after"), "cell_upsert", data_dir
    )
    [(files_before, files_after)] = collect_sorted_rows(
        compacted_df["files_before", "files_after"].distinct()
    )
    minutes_df = (
        CELL_WRITES.read(spark, data_dir)
        .select(F.floor(F.unix_millis("written_at") / 60_000))
        .distinct()
    )
    assert files_before >= minutes_df.count() > files_after
    assert files_after == len(list(tmp_path.rglob("*.parquet"))) <= 24


def test_compaction_preserves_cells_after_crash_and_keeps_concurrent_writes(spark, own):
    root, store, remove_files = own
    for write in (
        cell_write(1, "a", 1),
        cell_write(2, "a", 2, at=T0 + 5),
        cell_write(3, "b", 3),
    ):
        store.put(make_df(spark, CELL_WRITES, [write]))
    with pytest.raises(SimulatedCrash):
        store_upkeep.compact(store, crash_on_nth_remove(1, remove_files))
    assert [
        row[1:] for row in collect_sorted_rows(cells.decode_cells(store.cells()))
    ] == [("a", 2), ("b", 3)]

    def write_and_remove(files):
        store.put(
            make_df(
                spark,
                CELL_WRITES,
                [cell_write(4, "a", 9, at=T0 + 4), cell_write(5, "b", 7)],
            )
        )
        remove_files(files)

    store_upkeep.compact(store, write_and_remove)
    store_upkeep.compact(store, remove_files)
    assert [
        row[1:] for row in collect_sorted_rows(cells.decode_cells(store.writes()))
    ] == [("a", 2), ("b", 7)]
    assert len(store.files()) == len(list(Path(root).rglob("*.parquet"))) == 1


def test_count_job_increments_compacted_counts_after_failure_or_external_write(
    spark, tmp_path, own
):
    _, store, remove_files = own
    job = make_count_job(
        spark, tmp_path, store, [[make_message("a a b")], [make_message("a")]]
    )
    assert fail_after_write(job, 1)
    store_upkeep.merge_counts(
        store, words.batch_counts(make_df(spark, MESSAGES, [make_message("b b b b")]))
    )
    store_upkeep.compact(store, remove_files)
    assert collect_sorted_rows(cells.decode_cells(job.run())) == [
        (ROW_KEY, "a", 3),
        (ROW_KEY, "b", 4),
    ]
    store_upkeep.compact(store, remove_files)
    add_files(tmp_path / "data", MESSAGES, [make_message("a b")])
    assert collect_sorted_rows(cells.decode_cells(job.run())) == [
        (ROW_KEY, "a", 4),
        (ROW_KEY, "b", 2),
    ]


def test_cli_compact_lists_redundant_files_without_deleting_them(spark, own, capsys):
    root, store, _ = own
    for write_id in range(2):
        store.put(make_df(spark, CELL_WRITES, [cell_write(write_id, "a", 1)]))
    files_before = store.files()
    files_on_disk = set(Path(root).rglob("*.parquet"))
    cli.main(["compact", "--store", root, "--since-ms", str(T0)])
    assert capsys.readouterr().out.splitlines() == files_before
    assert files_on_disk < set(Path(root).rglob("*.parquet"))
    assert set(files_before).isdisjoint(store.files())


def test_file_deletion_is_restricted_to_newly_created_directory(spark, tmp_path, own):
    root, _, remove_files = own
    (tmp_path / "mine").write_text("mine")
    for path in (f"{tmp_path}/mine", f"{root}/../mine", root):
        with pytest.raises(ValueError, match="is not in"):
            remove_files([path])
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).make_own()


def test_write_log_has_unique_ids_and_supports_audits(spark, tmp_path, own):
    _, store, _ = own
    make_count_job(
        spark, tmp_path, store, [[make_message("a b")], [make_message("a a")]]
    ).run()
    store_upkeep.merge_counts(
        store, words.batch_counts(make_df(spark, MESSAGES, [make_message("c d")]))
    )
    writes_df = store.writes()
    assert writes_df.count() == writes_df.select("write_id").distinct().count() == 5
    overwritten_df = store_audit.find_overwritten_cells(writes_df).drop("span_ms")
    assert collect_sorted_rows(overwritten_df) == [
        (ROW_KEY, "word_counts", "61", 2, 2, 1, 3, 2)
    ]
    assert (
        collect_sorted_rows(
            store_audit.with_invalid_reason(store.cells()).select("reason")
        )
        == [(None,)] * 4
    )


@pytest.mark.parametrize("stop_in_step", [1, 2])
def test_erasure_is_idempotent_after_crash(spark, tmp_path, own, stop_in_step):
    root, store, remove_files = own
    to_keep = [
        make_message("both kept", key=None),
        make_message("both", offset=1, key=b"bob2"),
        make_message("x", T0 * 2, offset=2),
    ]
    to_erase = [
        make_message("both both private", offset=3, key=b"bob"),
        make_message("both", offset=4, key=b"\xff"),
    ]
    source_path = MESSAGES.path(
        make_data_dir(
            tmp_path / "data",
            messages=[[to_keep[0], to_erase[0]], [*to_keep[1:], to_erase[1]]],
        )
    )
    job = ArchiveJob(stream_files(spark, source_path, MESSAGES.schema, 1), root)
    store_upkeep.merge_counts(store, words.batch_counts(job.run()))
    unaffected_files = {
        path for path in Path(root).rglob("*.parquet") if f"={T0}" not in str(path)
    }

    with pytest.raises(SimulatedCrash):
        erasure.erase_senders(
            job.archive,
            store,
            [b"bob", b"\xff"],
            crash_on_nth_remove(stop_in_step, remove_files),
        )
    for _ in range(2):
        erasure.erase_senders(job.archive, store, [b"bob", b"\xff"], remove_files)
        assert collect_sorted_rows(job.result()) == collect_sorted_rows(
            make_df(spark, MESSAGES, to_keep)
        )
        assert [
            row[1:] for row in collect_sorted_rows(cells.decode_cells(store.writes()))
        ] == [("both", 2), ("kept", 1), ("x", 1)]
    assert len(unaffected_files) == 2
    assert all(path.exists() for path in unaffected_files)


@pytest.mark.parametrize(
    "job", [store_jobs.store_compaction, store_jobs.sender_erasure]
)
def test_interrupted_job_completes_on_rerun_with_same_output_path(
    spark, tmp_path, monkeypatch, capsys, job
):
    writes = [cell_write(1, "a", 1), cell_write(2, "a", 2, at=T0 + 60_000)]
    messages = [make_message("a b", key=b"user-5"), make_message("a", offset=1)]
    data_dir = make_data_dir(
        tmp_path / "data", messages=[messages], cell_writes=[writes]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "make_own", lambda _: Mock(side_effect=SimulatedCrash))
        job(spark, data_dir, output=f"{tmp_path}/out")
    files_after_crash = set(tmp_path.rglob("*.parquet"))
    compacted_rows = [
        (f"{T0} ms", "word_counts", "61", "00000002", 2, T0 + 60_000, 2, 1)
    ]
    expected = (
        compacted_rows
        if job is store_jobs.store_compaction
        else [(ROW_KEY, "a", 2, 1), (ROW_KEY, "b", 1, None)]
    )
    for _ in range(2):
        assert (
            collect_sorted_rows(job(spark, data_dir, output=f"{tmp_path}/out"))
            == expected
        )
        assert ".parquet" in capsys.readouterr().out
    assert all(path.exists() for path in files_after_crash)
    assert (
        MessageArchive(spark, f"{tmp_path}/out")
        .deliveries()
        .filter(F.col("msg_key") == b"user-5")
        .isEmpty()
    )


def test_erasure_keeps_other_senders_redeliveries_and_count_job_resumes(
    spark, tmp_path, own
):
    root, store, remove_files = own
    to_keep = make_message("a", T0 + 1, topic="a topic/ü")
    to_erase = make_message("a a b", T0 + 900, offset=1, key=b"bob")
    count_job = make_count_job(
        spark, tmp_path, store, [[to_keep, to_keep, to_erase], [to_keep, to_erase]]
    )
    archive_job = ArchiveJob(
        stream_files(spark, MESSAGES.path(f"{tmp_path}/data"), MESSAGES.schema, 1), root
    )
    assert fail_after_write(archive_job, 1)
    assert archive_job.run().count() == 2
    assert collect_sorted_rows(cells.decode_cells(count_job.run())) == [
        (ROW_KEY, "a", 7),
        (ROW_KEY, "b", 2),
    ]

    erasure.erase_senders(archive_job.archive, store, [b"bob"], remove_files)
    assert collect_sorted_rows(cells.decode_cells(store.writes())) == [
        (ROW_KEY, "a", 3)
    ]
    rows_on_disk = [
        row
        for path in Path(root).rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert {row.get("msg_key") or row.get("qualifier") for row in rows_on_disk} == {
        b"k",
        b"a",
    }
    add_files(tmp_path / "data", MESSAGES, [make_message("a b", offset=2)])
    assert collect_sorted_rows(cells.decode_cells(count_job.run())) == [
        (ROW_KEY, "a", 4),
        (ROW_KEY, "b", 1),
    ]


def test_erasure_rejects_archive_without_delivery_counts(spark, own):
    root, store, remove_files = own
    messages_df = make_df(
        spark, MESSAGES, [make_message("a"), make_message("a", offset=1, key=b"bob")]
    )
    messages_df.drop("topic").withColumn("arrival_ms", F.lit(T0)).write.parquet(
        f"{root}/archive/topic=chat/period_start_ms={T0}"
    )
    with pytest.raises(PySparkException, match="how often"):
        erasure.erase_senders(
            MessageArchive(spark, root), store, [b"bob"], remove_files
        )
