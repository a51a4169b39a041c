"""Tests that backlog scheduling matches sequential execution of rate-limited batches and drops no records."""

import random
from collections import Counter, defaultdict, deque

import pytest

from tests.support import T0, make_df, make_data_dir, make_message, collect_sorted_rows
from wordtide.functions.clock import BATCH_MS
from wordtide.operators import backlog
from wordtide.operators.cells import decode_cells
from wordtide.operators.log import OFFSETS_PER_BLOCK
from wordtide.plans import counting
from wordtide.sources.tables import MESSAGES
from wordtide.store.cell_store import CellStore


def simulate_batches(
    rows: list[tuple], started_ms: int, per_partition: int
) -> dict[tuple, int]:
    """Simulate the batches sequentially and return each record's batch time."""
    pending = defaultdict(deque)
    batch_times = {}
    now = started_ms
    for topic, partition, offset, *_, arrival_ms in sorted(set(rows)):
        pending[topic, partition].append((offset, arrival_ms))
    while any(pending.values()):
        now += BATCH_MS
        for partition, records in pending.items():
            for _ in range(per_partition):
                if records and records[0][1] < now:
                    batch_times[*partition, records.popleft()[0]] = now
    return batch_times


@pytest.mark.parametrize("per_partition", [1, 3, 1_000])
def test_schedule_matches_sequential_simulation(spark, per_partition):
    rng = random.Random(per_partition)
    # Offsets span several blocks. Records arrive out of offset order, both before and after the start time.
    offsets = sorted(rng.sample(range(-OFFSETS_PER_BLOCK, 4 * OFFSETS_PER_BLOCK), 150))
    rows = [
        make_message(
            "a",
            T0 + (i // 20 * 30 + rng.randrange(-45, 5)) * 1_000,
            partition=i % 5 // 4,
            offset=offset,
        )
        for i, offset in enumerate(offsets)
    ]
    batch_times = simulate_batches(rows, T0 + 1_000, per_partition)
    scheduled_df = backlog.schedule(
        make_df(spark, MESSAGES, rows + rows[:40]), T0 + 1_000, per_partition
    )
    actual = collect_sorted_rows(
        scheduled_df["topic", "partition_id", "msg_offset", "batch_time_ms"]
    )
    assert actual == sorted(
        (*record_key, time) for record_key, time in batch_times.items()
    )
    assert collect_sorted_rows(
        backlog.compute_batch_progress(scheduled_df)[
            "batch_time_ms", "n_records", "backlog"
        ]
    ) == [
        (time, n_records, sum(row[-1] < time < batch_times[row[:3]] for row in rows))
        for time, n_records in sorted(Counter(batch_times.values()).items())
    ]


def test_catch_up_matches_hand_computed_results(spark, tmp_path):
    backlog_rows = [
        make_message(text, T0 - 500, offset=i)
        for i, text in enumerate(["a a", " b", None, "  ", "c"])
    ]
    rows = [
        *backlog_rows,
        backlog_rows[0],
        make_message("a", T0, topic="other"),
        make_message("d", T0 + 10_000, offset=9),
    ]
    data_dir = make_data_dir(tmp_path / "data", messages=[rows])
    for _ in range(2):
        assert collect_sorted_rows(
            counting.backlog_catch_up(spark, data_dir, T0, 2, f"{tmp_path}/out")
        ) == [
            (T0 + 2_000, 3, 5, 3, 2_500, 3),
            (T0 + 4_000, 2, 0, 0, 4_500, 1),
            (T0 + 6_000, 1, 1, 1, 6_500, 0),
            (T0 + 12_000, 1, 1, 1, 2_000, 0),
        ]
    expected_cells = [
        (2_000, "", 1),
        (2_000, "a", 3),
        (2_000, "b", 1),
        (6_000, "c", 1),
        (12_000, "d", 1),
    ]
    actual = collect_sorted_rows(
        decode_cells(CellStore.open(spark, f"{tmp_path}/out").writes())
    )
    assert actual == [
        (f"{T0 + elapsed_ms} ms", word, n) for elapsed_ms, word, n in expected_cells
    ]
    assert [
        row[3:]
        for row in collect_sorted_rows(
            counting.backlog_offset_ranges(spark, data_dir, "chat", T0, 2)
        )
    ] == [
        (0, 1, 2, 3),
        (2, 3, 2, 1),
        (4, 4, 1, 0),
        (9, 9, 1, 0),
    ]


def test_schedule_rejects_zero_per_partition_limit(spark):
    with pytest.raises(ValueError, match="take a record"):
        backlog.schedule(make_df(spark, MESSAGES, []), T0, 0)
