"""Tests for the compacted base: read efficiency, file sizing and write durability under any order of operations."""

import random
import re
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    T0,
    cell_write,
    make_df,
    physical_plan,
    recorded,
    collect_sorted_rows,
    sample_data_dir,
    small,
)
from wordtide.functions.clock import DAY_MS, HOUR_MS, TEN_MINUTES_MS
from wordtide.operators import cells
from wordtide.operators.store_upkeep import compact, upsert_in_increments
from wordtide.plans import counting
from wordtide.sources.tables import CELL_WRITES
from wordtide.store import cell_files, cell_store
from wordtide.store.cell_store import CellStore
from wordtide.store.filesystem import Folder
from wordtide.store.period_log import TimePartitionedLog, Span


@pytest.fixture
def remove(spark, tmp_path):
    return Folder(spark, f"{tmp_path}/store").make_own()


@pytest.fixture
def store(spark, tmp_path, remove):
    return CellStore.create(spark, f"{tmp_path}/store")


def make_cell_writes_df(spark, *writes):
    return make_df(spark, CELL_WRITES, writes)


def read_counts(store) -> list[tuple]:
    return [row[1:] for row in collect_sorted_rows(cells.decode_cells(store.cells()))]


def test_bulk_loaded_cells_are_read_without_aggregation_shuffle_or_join(spark):
    assert not re.search(
        "Aggregate|Exchange|Join",
        physical_plan(counting.cell_write(spark, sample_data_dir("sf0.001"))),
    )


def test_merge_on_read_aggregates_only_updated_cells_and_joins_only_their_partition(
    spark, store, monkeypatch
):
    monkeypatch.setattr(cell_files, "STRETCH_CELLS", 3)
    batch_times = [T0 + hour * HOUR_MS for hour in range(3)]
    store.load(
        make_cell_writes_df(
            spark,
            *[
                cell_write(1, word, 1, batch=batch_ms)
                for batch_ms in batch_times
                for word in "abc"
            ],
        )
    )
    store.put(
        make_cell_writes_df(
            spark, cell_write(2, "a", 2), cell_write(0, "b", 9), cell_write(3, "new", 3)
        )
    )
    monkeypatch.setattr(
        cell_store,
        "current_cells",
        current_cells_spy := Mock(wraps=cells.current_cells),
    )
    assert read_counts(store) == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("new", 3),
        *[("a", 1), ("b", 1), ("c", 1)] * 2,
    ]
    agg_input_df = current_cells_spy.call_args.args[0]
    assert collect_sorted_rows(agg_input_df["qualifier", "write_id"]) == [
        (b"a", 1),
        (b"a", 2),
        (b"b", 0),
        (b"b", 1),
        (b"new", 3),
    ]
    assert len(agg_input_df.inputFiles()) == 2 < len(store.files())


def test_counts_from_base_and_log_match_counts_from_all_writes(
    spark, store, awkward_dir
):
    writes_df = CELL_WRITES.read(spark, awkward_dir)
    expected = collect_sorted_rows(cells.counts_from_writes(writes_df))
    upsert_in_increments(store, writes_df, 2)
    assert collect_sorted_rows(store.counts()) == expected
    store.rewrite()
    span = Span(expected[len(expected) // 3][0], expected[len(expected) // 2][0])
    assert collect_sorted_rows(store.counts(span)) == [
        row for row in expected if span.first <= row[0] <= span.last
    ]
    assert "Exchange" not in physical_plan(store.counts())


def test_interleaved_puts_loads_and_partial_compactions_preserve_latest_writes(
    spark, store, remove, monkeypatch
):
    monkeypatch.setattr(cell_files, "STRETCH_CELLS", 5)
    rng = random.Random(4)
    latest_writes = {}
    write_ids = iter(range(10**6))
    keys = [*(f"{T0 + i * 400_000} ms" for i in range(9)), "probe", f"{T0}", "2000 ms"]
    for step in "put compact put part put load put part load compact".split():
        if step in ("put", "load"):
            sampled_cells = rng.sample(
                [(key, word) for key in rng.sample(keys, 5) for word in "abc"], 9
            )
            writes = [
                cell_write(
                    next(write_ids), word, 1, row_key=key, at=T0 + rng.randrange(3)
                )
                for key, word in sampled_cells
            ]
            getattr(store, step)(make_cell_writes_df(spark, *writes))
            for write_id, key, _, qualifier, _, written_at in writes:
                latest_writes[key, qualifier] = max(
                    latest_writes.get((key, qualifier), ()), (written_at, write_id)
                )
        elif step == "compact":
            compact(store, remove)
        else:
            # A rewrite leaves the replaced files on disk, and reads must ignore them.
            store.rewrite(Span(T0 + 600_000, T0 + 1_800_000))
        actual = collect_sorted_rows(store.cells()["row_key", "qualifier", "write_id"])
        assert actual == sorted(
            (*cell, write_id) for cell, (_, write_id) in latest_writes.items()
        ), step
    assert store.writes().count() == len(latest_writes)
    assert list(store.replaced_files()) == []


def test_repeated_compaction_keeps_sparse_week_in_one_file(
    spark, store, remove, tmp_path
):
    batch_times = range(T0, T0 + 7 * DAY_MS, 5 * HOUR_MS)
    for chunk in (batch_times[10:20], batch_times[20:], batch_times[:10]):
        store.put(
            make_cell_writes_df(
                spark, *[cell_write(1, "a", 1, batch=batch_ms) for batch_ms in chunk]
            )
        )
        compact(store, remove)
    [file] = tmp_path.rglob("*.parquet")
    assert pq.ParquetFile(file).read()["row_key"].to_pylist() == [
        f"{batch_ms} ms" for batch_ms in batch_times
    ]


def test_initial_load_skips_caching_and_compaction_merges_small_partitions(
    spark, store, remove, monkeypatch
):
    monkeypatch.setattr(cell_files, "STRETCH_CELLS", 3)
    words_by_hour = ["a", "ab", "abc", "a"]
    writes = [
        cell_write(1, word, 1, batch=T0 + hour * HOUR_MS)
        for hour, words in enumerate(words_by_hour)
        for word in words
    ]
    with recorded(monkeypatch, cell_store, "cached") as cache_calls:
        store.load(
            make_cell_writes_df(spark, *writes, cell_write(2, "z", 1, row_key="probe"))
        )
    loaded_files = store.files()
    cells_before = collect_sorted_rows(store.cells())
    assert (cache_calls, len(loaded_files), len(cells_before)) == ([], 5, 8)
    compact(store, remove)
    compacted_files = store.files()
    assert (len(compacted_files), len(set(compacted_files) & set(loaded_files))) == (
        4,
        3,
    )
    assert collect_sorted_rows(store.cells()) == cells_before
    compact(store, remove)
    assert store.files() == compacted_files


def test_load_succeeds_after_empty_load(spark, store):
    store.load(make_cell_writes_df(spark))
    assert store.files() == []
    store.load(make_cell_writes_df(spark, cell_write(1, "a", 1)))
    assert read_counts(store) == [("a", 1)]


def test_wide_row_is_split_across_files_and_full_partitions_are_not_rewritten(
    spark, store, remove, monkeypatch
):
    monkeypatch.setattr(cell_files, "STRETCH_CELLS", 100)
    monkeypatch.setattr(cell_files, "FILE_CELLS", 100)
    store.load(
        make_cell_writes_df(spark, *[cell_write(1, f"w{i}", 1) for i in range(300)])
    )
    wide_row_files = store.files()
    store.put(
        make_cell_writes_df(spark, cell_write(2, "a", 1, batch=T0 + TEN_MINUTES_MS))
    )
    compact(store, remove)
    assert len(wide_row_files) == 3
    assert set(wide_row_files) < set(store.files())
    compacted_files = store.files()
    compact(store, remove)
    assert store.files() == compacted_files


def test_write_is_not_lost_during_concurrent_compaction(
    spark, store, remove, tmp_path, monkeypatch
):
    store.put(make_cell_writes_df(spark, cell_write(1, "a", 1)))
    original_append = TimePartitionedLog.append

    def append_after_compaction(*args):
        monkeypatch.setattr(TimePartitionedLog, "append", original_append)
        compact(CellStore.open(spark, f"{tmp_path}/store"), remove)
        original_append(*args)

    monkeypatch.setattr(TimePartitionedLog, "append", append_after_compaction)
    store.put(make_cell_writes_df(spark, cell_write(2, "b", 2)))
    assert read_counts(store) == [("a", 1), ("b", 2)]


def test_conflicting_rewrite_has_no_effect_and_orphan_files_are_removed(
    spark, store, remove, tmp_path, monkeypatch
):
    store.put(make_cell_writes_df(spark, cell_write(1, "a", 1)))

    def get_sizes_after_compaction(df):
        monkeypatch.undo()
        CellStore.open(spark, f"{tmp_path}/store").rewrite()
        return cell_files.period_sizes(df)

    monkeypatch.setattr(cell_store, "period_sizes", get_sizes_after_compaction)
    with pytest.raises(cell_files.ConcurrentRewriteError):
        store.load(make_cell_writes_df(spark, cell_write(2, "a", 2)))
    assert read_counts(store) == [("a", 1)]
    compact(store, remove)
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_compaction_keeps_cells_isolated_by_owner(spark, tmp_path):
    store = CellStore.create(spark, str(tmp_path), owner="team")
    schema = f"team string, {CELL_WRITES.schema}"
    store.put(
        small(
            spark, schema, [("", *cell_write(1, "a", 1)), ("x", *cell_write(2, "a", 2))]
        )
    )
    store.rewrite()
    store.put(small(spark, schema, [("", *cell_write(3, "a", 3))]))
    assert collect_sorted_rows(
        cells.decode_cells(store.cells(), "team")["team", "n"]
    ) == [("", 3), ("x", 2)]
