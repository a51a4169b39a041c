"""Tests that scans return the rows of a key range in byte order and skip unneeded partitions and files."""

from pathlib import Path

import pytest

from tests.support import (
    T0,
    cell_write,
    make_df,
    make_data_dir,
    physical_plan,
    recorded,
    collect_sorted_rows,
    rows_scanned,
)
from wordtide import cli
from wordtide.functions.clock import TEN_MINUTES_MS
from wordtide.operators import cells
from wordtide.operators.cells import KeyRange
from wordtide.plans import store as store_jobs
from wordtide.sources.tables import CELL_WRITES
from wordtide.store.cell_files import CellFiles
from wordtide.store.cell_store import CellStore
from wordtide.store.period_log import Span

TIMES = [
    T0 + period * TEN_MINUTES_MS + offset_ms
    for period in range(24)
    for offset_ms in (0, TEN_MINUTES_MS - 1)
]
ROW_KEYS = [f"{batch_ms} ms" for batch_ms in TIMES]
# Synthetic keys that other tools might write. They sort before, between and after the well-formed keys.
MALFORMED_ROW_KEYS = [
    "",
    f"0{ROW_KEYS[40]}",
    f"{TIMES[9]}",
    f"{ROW_KEYS[9]} ",
    f"{TIMES[30] // 1000} ms",
    "2000 ms",
    "probe-1",
    "é",
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    """Return the path of a 24-period store with the middle periods compacted and one of their cells overwritten."""
    store_path = str(tmp_path_factory.mktemp("store"))
    store = CellStore.create(spark, store_path)
    writes = [
        cell_write(1, word, 1, row_key=key)
        for key in ROW_KEYS + MALFORMED_ROW_KEYS
        for word in "ba"
    ]
    store.put(make_df(spark, CELL_WRITES, writes))
    store.rewrite(Span(TIMES[16], TIMES[31]))
    store.put(
        make_df(spark, CELL_WRITES, [cell_write(2, "b", 7, row_key=ROW_KEYS[20])])
    )
    return store_path


@pytest.mark.parametrize(
    ("limit", "start", "stop", "reverse"),
    [
        (1, None, None, False),
        (3, None, None, False),
        (0, None, None, False),
        (100, None, None, True),
        (5, None, None, True),
        (4, ROW_KEYS[8], None, False),
        (9, ROW_KEYS[19], ROW_KEYS[21], False),
        (20, "17092", ROW_KEYS[33][:9], True),
        (5, ROW_KEYS[9], ROW_KEYS[8], False),
        (5, "3", None, False),
    ],
)
def test_scan_selects_rows_by_key_byte_order(spark, root, limit, start, stop, reverse):
    keys_in_range = [
        key
        for key in ROW_KEYS + MALFORMED_ROW_KEYS
        if (start or "") <= key and (stop is None or key < stop)
    ]
    expected_keys = sorted(keys_in_range, key=str.encode, reverse=reverse)[:limit]
    expected = [
        cell
        for key in expected_keys
        for cell in ((key, 1, "a", 1), (key, 2, "b", 7 if key == ROW_KEYS[20] else 1))
    ]
    scanned_df = CellStore.open(spark, root).scan(limit, KeyRange(start, stop), reverse)
    assert collect_sorted_rows(scanned_df["row_key", "pos", "word", "n"]) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("start", "reverse", "period"),
    [(None, False, 0), (None, True, 23), (ROW_KEYS[36], False, 18)],
)
def test_single_row_scan_reads_one_time_partition_and_malformed_key_partition(
    spark, root, monkeypatch, start, reverse, period
):
    with recorded(monkeypatch, CellFiles, "read") as read_dfs:
        CellStore.open(spark, root).scan(1, KeyRange(start), reverse)
    partitions = {Path(file).parent.name for df in read_dfs for file in df.inputFiles()}
    assert partitions == {
        "period_start_ms=0",
        f"period_start_ms={T0 + period * TEN_MINUTES_MS}",
    }


@pytest.fixture(scope="module")
def sparse(spark, tmp_path_factory) -> CellStore:
    """Return a store with `a` in every row, `é` in three (the last overwritten) and the empty word in one."""
    store = CellStore.create(spark, str(tmp_path_factory.mktemp("sparse")))
    writes = [cell_write(1, "a", 1, row_key=key) for key in ROW_KEYS]
    writes += [
        cell_write(1, word, i, row_key=ROW_KEYS[i])
        for word, i in [("é", 3), ("é", 20), ("é", 42), ("", 20)]
    ]
    store.put(
        make_df(
            spark, CELL_WRITES, [*writes, cell_write(2, "é", 7, row_key=ROW_KEYS[42])]
        )
    )
    store.rewrite(Span(TIMES[16], TIMES[31]))
    return store


@pytest.mark.parametrize(
    ("words", "limit", "reverse", "expected"),
    [
        (["é"], 2, False, [(3, 1, "é", 3), (20, 1, "é", 20)]),
        (["é", "", "é"], 2, True, [(20, 1, "", 20), (20, 2, "é", 20), (42, 1, "é", 7)]),
        (["never"], 1, False, []),
        ([], 1, False, []),
    ],
)
def test_scan_limit_counts_only_rows_matching_word_filter(
    sparse, words, limit, reverse, expected
):
    scanned_df = sparse.scan(limit, reverse=reverse, words=words)
    assert collect_sorted_rows(scanned_df["row_key", "pos", "word", "n"]) == [
        (ROW_KEYS[i], *cell) for i, *cell in expected
    ]


def test_scan_pushes_down_word_filter_and_prunes_older_partitions(
    spark, sparse, monkeypatch
):
    with recorded(monkeypatch, CellFiles, "read") as read_dfs:
        scanned_df = sparse.scan(1, reverse=True, words=["é"])
    partitions = {Path(file).parent.name for df in read_dfs for file in df.inputFiles()}
    assert partitions == {
        f"period_start_ms={T0 + period * TEN_MINUTES_MS}" for period in range(20, 24)
    }
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(scanned_df)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(qualifier" in plan


def test_cli_scan_filters_by_word(spark, root, capsys):
    cli.main(
        [
            "scan",
            "--store",
            root,
            "--limit",
            "2",
            "--start-row",
            ROW_KEYS[1],
            "--word",
            "b",
        ]
    )
    output_lines = [
        line.split(", timestamp=")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert output_lines == [f"{key}  column=word_counts:b" for key in ROW_KEYS[1:3]]


def test_cli_scans_key_range_in_reverse(spark, root, capsys):
    cli.main(
        [
            "scan",
            "--store",
            root,
            "--limit",
            "2",
            "--stop-row",
            ROW_KEYS[3],
            "--reverse",
        ]
    )
    output_lines = [
        line.split(", timestamp=")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert output_lines == [
        f"{key}  column=word_counts:{word}"
        for key in (ROW_KEYS[2], ROW_KEYS[1])
        for word in "ab"
    ]


def test_scan_uses_first_log_file_to_skip_files_with_only_later_keys(
    spark, tmp_path, monkeypatch
):
    files = [
        [cell_write(1, f"w{i}", 1, row_key=key) for i in range(50)]
        for key in ROW_KEYS[1:11]
    ]
    files[6].append(cell_write(2, "late", 2, row_key=ROW_KEYS[0]))
    with recorded(monkeypatch, cells.KeyRange, "select") as selected_dfs:
        scanned_df = store_jobs.cell_scan(
            spark, make_data_dir(tmp_path, cell_writes=files)
        )
    assert collect_sorted_rows(scanned_df["row_key", "word"]) == [(ROW_KEYS[0], "late")]
    assert [rows_scanned(df) for df in selected_dfs] == [50, 101, 51]
