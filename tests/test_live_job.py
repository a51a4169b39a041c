"""Tests for the live count job: broker timestamps, committed offsets and idle heartbeats."""

import json
import time
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import T0, make_df, make_data_dir, make_message, collect_sorted_rows
from wordtide import cli
from wordtide.functions.cell_bytes import parse_batch_time
from wordtide.operators.cells import decode_cells
from wordtide.sources import kafka
from wordtide.sources.replay import stream_files
from wordtide.sources.tables import MESSAGES, OFFSET_COMMITS
from wordtide.store.cell_store import CellStore
from wordtide.store.positions import OffsetTable
from wordtide.streaming import launch
from wordtide.streaming.heartbeat import await_with_heartbeat
from wordtide.streaming.recovery import fail_after_write


@pytest.fixture
def opened(spark, monkeypatch):
    """Mock Kafka with three Kafka-schema records per trigger. Return a list capturing each stream's options."""
    captured_options = []

    def fake_stream_kafka(_, options):
        captured_options.append(options)
        records = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 3).load()
        )
        return kafka.to_messages(
            records.select(
                F.lit(None).cast("binary").alias("key"),
                F.lit(b"a").alias("value"),
                F.lit("chat").alias("topic"),
                F.lit(0).alias("partition"),
                F.col("value").alias("offset"),
                "timestamp",
                F.lit(0).alias("timestampType"),
            )
        )

    monkeypatch.setattr(kafka, "stream_kafka", fake_stream_kafka)
    monkeypatch.setattr(
        kafka, "broker_partitions", lambda *_: [("chat", 1), ("chat", 0), ("alerts", 0)]
    )
    return captured_options


def make_count_job(spark, tmp_path, source, *extra_args):
    CellStore.create(spark, f"{tmp_path}/store")
    argv = [
        source,
        "chat,alerts",
        "SSL",
        "g",
        "--store",
        f"{tmp_path}/store",
        "--quiet",
        *extra_args,
    ]
    return launch.create_count_job(spark, launch.parse_job_arguments(argv))


def make_offsets_table(spark, tmp_path, *commits):
    table = OffsetTable(spark, f"{tmp_path}/positions")
    table.load(make_df(spark, OFFSET_COMMITS, commits))
    return table


def test_kafka_cell_timestamp_is_not_before_batch_time_and_replay_preserves_row_key(
    spark, tmp_path, opened
):
    job = make_count_job(spark, tmp_path, "broker:9092")
    started_ms = time.time() * 1000
    assert fail_after_write(job, 0)
    assert fail_after_write(job, 0)
    timestamps_df = job.store.writes().select(
        parse_batch_time(F.col("row_key")).alias("key"), F.unix_millis("written_at")
    )
    (batch_ms, first_write_ms), (replayed_batch_ms, second_write_ms) = (
        collect_sorted_rows(timestamps_df)
    )
    assert (
        started_ms <= batch_ms == replayed_batch_ms <= first_write_ms < second_write_ms
    )
    assert [n for *_, n in collect_sorted_rows(decode_cells(job.result()))] == [3]


def test_max_offsets_per_trigger_has_default_and_is_configurable(
    spark, tmp_path, opened
):
    make_count_job(spark, tmp_path, "broker:9092")
    make_count_job(spark, tmp_path, "broker:9092", "--max-records", "500")
    assert [options["maxOffsetsPerTrigger"] for options in opened] == [
        str(kafka.MAX_RECORDS_PER_TRIGGER),
        "500",
    ]
    with pytest.raises(ValueError, match="take a record"):
        make_count_job(spark, tmp_path, "broker:9092", "--max-records", "0")


def test_kafka_starts_from_committed_offsets_and_commits_only_after_write(
    spark, tmp_path, opened
):
    commits = [
        (1, "g", "chat", 0, 7, T0 * 2),
        (2, "g", "chat", 1, None, T0),
        (3, "g", "chat", 9, 1, T0),
    ]
    offsets_table = make_offsets_table(
        spark, tmp_path, *commits, (4, "other", "alerts", 0, 5, T0)
    )
    job = make_count_job(
        spark, tmp_path, "broker:9092", "--positions", f"{tmp_path}/positions"
    )
    assert json.loads(opened[0]["startingOffsets"]) == {
        "alerts": {"0": -1},
        "chat": {"0": 7, "1": -1},
    }

    original_write, job.store.write = job.store.write, Mock(
        side_effect=OSError("the store is full")
    )
    with pytest.raises(Exception, match="the store is full"):
        job.run()
    assert collect_sorted_rows(offsets_table.read("g")) == [
        ("chat", 0, 7),
        ("chat", 9, 1),
    ]
    job.store.write = original_write
    assert fail_after_write(job, 0)
    assert collect_sorted_rows(offsets_table.read("g")) == [
        ("chat", 0, 3),
        ("chat", 9, 1),
    ]


def test_out_of_order_archive_commits_offsets_only_for_fully_read_partitions(
    spark, tmp_path, monkeypatch
):
    files = [
        [
            make_message("late", T0 + 5, offset=9),
            make_message("new", T0 + 5, partition=1, offset=4),
        ],
        [
            make_message("read", offset=4),
            make_message("backlog", offset=5),
            make_message("missed", partition=1, offset=3),
        ],
    ]
    source = MESSAGES.path(make_data_dir(tmp_path / "data", messages=files))
    monkeypatch.setattr(
        launch, "stream_files", lambda *args: stream_files(*args, files_per_trigger=1)
    )
    offsets_table = make_offsets_table(spark, tmp_path, (1, "g", "chat", 0, 5, T0))
    extra_args = "--positions", f"{tmp_path}/positions", "--started-ms", str(T0 + 1)
    job = make_count_job(spark, tmp_path, source, *extra_args)
    assert fail_after_write(job, 0)
    assert collect_sorted_rows(offsets_table.read("g")) == [
        ("chat", 0, 5),
        ("chat", 1, 5),
    ]
    job.run()
    assert collect_sorted_rows(job.report()) == [
        ("chat", 0, 5, 10, 2, 2),
        ("chat", 1, 4, 5, 1, 1),
    ]
    stored_df = make_count_job(spark, tmp_path, source, *extra_args).run()
    assert collect_sorted_rows(decode_cells(stored_df).drop("row_key")) == [
        ("backlog", 1),
        ("late", 1),
        ("new", 1),
    ]


def test_batch_without_words_is_printed_but_not_stored(spark, tmp_path, capsys):
    source = MESSAGES.path(make_data_dir(tmp_path, messages=[[make_message("  ")]]))
    store_args = ["--store", f"{tmp_path}/store"]
    cli.main(["create", *store_args])
    cli.main(["count", source, "chat", "SSL", "g", *store_args, "--once"])
    assert capsys.readouterr().out == f"Time: {T0 + 2000} ms {{}}\n"
    assert CellStore.open(spark, f"{tmp_path}/store").writes().isEmpty()


@pytest.mark.parametrize(("is_stuck", "n_lines"), [(False, 3), (True, 0)])
def test_heartbeat_prints_batch_times_when_idle_but_not_when_stuck(
    capsys, is_stuck, n_lines
):
    status = {"isDataAvailable": is_stuck, "isTriggerActive": is_stuck}
    await_termination = Mock(side_effect=[False, False, False, True])
    await_with_heartbeat(
        SimpleNamespace(
            awaitTermination=await_termination, lastProgress=None, status=status
        )
    )
    batch_times = [
        int(line.split()[1]) for line in capsys.readouterr().out.splitlines()
    ]
    assert len(batch_times) == n_lines
    assert all(batch_ms % 2000 == 0 for batch_ms in batch_times)
