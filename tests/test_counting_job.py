"""End-to-end tests for the counting job, from CLI arguments to stored bytes, including failure handling."""

import json
import sys
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    T0,
    add_files,
    cell_write,
    make_df,
    make_data_dir,
    make_message,
    collect_sorted_rows,
    sample_data_dir,
    run_sql,
)
from wordtide import cli
from wordtide.operators.cells import decode_cells
from wordtide.plans import counting
from wordtide.sources.kafka import to_messages, build_kafka_options
from wordtide.sources.replay import stream_files
from wordtide.sources.tables import (
    CELL_WRITES,
    CONSUMER_GROUPS,
    MESSAGES,
    OFFSET_COMMITS,
)
from wordtide.store.cell_store import CellStore, MissingTableError
from wordtide.streaming.counting import CountJob, trigger_time
from wordtide.streaming.groups import ResumedGroupJob
from wordtide.streaming.launch import create_count_job, parse_job_arguments
from wordtide.streaming.recovery import fail_after_write

ROW_KEY = f"{T0 + 2000} ms"
ONE_BATCH_IN_THREE_FILES = [
    [make_message("a b a")],
    [make_message("   ", T0 + 500)],
    [make_message("a c", T0 + 1000)],
]


def make_file_stream(spark, tmp_path, files):
    return stream_files(
        spark,
        MESSAGES.path(make_data_dir(tmp_path / "data", messages=files)),
        MESSAGES.schema,
        1,
    )


def make_count_job(spark, tmp_path, files, **options):
    store = CellStore.create(spark, f"{tmp_path}/store")
    return CountJob(
        make_file_stream(spark, tmp_path, files),
        store,
        f"{tmp_path}/job",
        **{"show": None, **options},
    )


def test_cli_create_count_and_scan(spark, tmp_path, capsys):
    rows = [
        make_message(" =new=====_ OK xmf", 1_560_335_059_000),
        make_message("later"),
        make_message("other", topic="unread"),
    ]
    source = MESSAGES.path(make_data_dir(tmp_path, messages=[rows]))
    store_args = ["--store", f"{tmp_path}/store"]
    cli.main(["create", *store_args])
    cli.main(
        ["count", source, "chat,chat", "PLAINTEXT", "team/a", *store_args, "--once"]
    )
    assert capsys.readouterr().out.splitlines() == [
        'Time: 1560335060000 ms {"": 1, "=new=====_": 1, "OK": 1, "xmf": 1}',
        f'Time: {ROW_KEY} {{"later": 1}}',
    ]
    cli.main(["scan", *store_args])
    scanned = [
        line.split(", timestamp=")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert scanned == [
        f"1560335060000 ms  column=word_counts:{word}"
        for word in ("", "=new=====_", "OK", "xmf")
    ]


def test_cli_run_writes_result_to_output_dir(spark, awkward_dir, tmp_path):
    cli.main(
        ["run", "text_line_word_count", awkward_dir, "--output", str(tmp_path / "out")]
    )
    assert ("b", 3) in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/result"))


def test_cli_run_forwards_job_parameters(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path / "data",
        messages=[[make_message("a"), make_message("b", topic="7", offset=5)]],
    )
    cli.main(
        [
            "run",
            "topic_subscribe",
            data_dir,
            "--topics",
            "7",
            "--output",
            f"{tmp_path}/topics",
        ]
    )
    cli.main(
        [
            "run",
            "word_count",
            data_dir,
            "--interval-ms",
            "10000",
            "--output",
            f"{tmp_path}/counts",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/topics/result")) == [
        ("7", 0, 5)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/counts/result")) == [
        (T0 + 10_000, "a", 1),
        (T0 + 10_000, "b", 1),
    ]


def test_cli_count_requires_four_positional_arguments(capsys):
    with pytest.raises(SystemExit):
        cli.main(["count", "broker:9092", "chat", "SSL", "--store", "anywhere"])
    assert "group" in capsys.readouterr().err


@pytest.mark.parametrize("families", [(), ("notes",)])
def test_job_fails_on_missing_table_or_column_family(spark, tmp_path, families):
    CellStore.create(spark, str(tmp_path), families=families)
    with pytest.raises(MissingTableError):
        cli.main(
            [
                "count",
                str(tmp_path),
                "chat",
                "SSL",
                "g",
                "--store",
                str(tmp_path),
                "--once",
            ]
        )


def test_null_value_fails_job_unless_skipped(spark, tmp_path):
    files = [[make_message("a"), make_message(None, offset=7)]]
    with pytest.raises(StreamingQueryException, match="null value in record chat/0/7"):
        make_count_job(spark, tmp_path / "strict", files).run()
    assert collect_sorted_rows(
        decode_cells(
            make_count_job(spark, tmp_path / "lax", files, skip_nulls=True).run()
        )
    ) == [(ROW_KEY, "a", 1)]


def test_preview_prints_at_most_ten_word_counts(spark, tmp_path, capsys):
    counting.stream_word_count(
        spark,
        make_data_dir(tmp_path, messages=[[make_message(" ".join("lkjihgfedcbaa"))]]),
    )
    assert (
        capsys.readouterr().out
        == f"Time: {ROW_KEY} {json.dumps(dict.fromkeys('abcdefghij', 1) | {'a': 2})} ...\n"
    )


@pytest.mark.parametrize("failing_trigger", [0, 2])
def test_batch_spanning_triggers_recovers_from_failure(
    spark, tmp_path, failing_trigger
):
    job = make_count_job(spark, tmp_path, ONE_BATCH_IN_THREE_FILES)
    assert fail_after_write(job, failing_trigger)
    assert collect_sorted_rows(decode_cells(job.run())) == [
        (ROW_KEY, "a", 3),
        (ROW_KEY, "b", 1),
        (ROW_KEY, "c", 1),
    ]


def test_restart_reads_only_new_files(spark, tmp_path):
    previews = []
    job = make_count_job(
        spark,
        tmp_path,
        [[make_message("a b")]],
        show=lambda df: previews.append(collect_sorted_rows(df["word", "n"])),
    )
    job.run()
    job.run()
    add_files(tmp_path / "data", MESSAGES, [make_message("a")])
    assert collect_sorted_rows(decode_cells(job.run())) == [
        (ROW_KEY, "a", 2),
        (ROW_KEY, "b", 1),
    ]
    assert previews == [[("a", 1), ("b", 1)], [("a", 2)]]


def test_only_triggers_with_late_data_read_stored_counts(spark, tmp_path):
    files = [[make_message("a", T0 + 2000 * batch)] for batch in (0, 1, 2, 3, 1)]
    job = make_count_job(spark, tmp_path, files)
    job.store.counts_written_by = lookup_spy = Mock(wraps=job.store.counts_written_by)
    job.store.reached_by = Mock(wraps=job.store.reached_by)
    assert [n for *_, n in collect_sorted_rows(decode_cells(job.run()))] == [1, 2, 1, 1]
    # The job's high-water mark is looked up only once, on the second trigger.
    job.store.reached_by.assert_called_once()
    assert [
        trigger_id
        for _, trigger_id, _ in (call.args for call in lookup_spy.call_args_list)
    ] == [4]


def test_restarted_job_increments_previously_written_batches(spark, tmp_path):
    one_hour_later = T0 + 3_600_000
    make_count_job(spark, tmp_path, [[make_message("a", one_hour_later)]]).run()
    restarted_job = make_count_job(
        spark, tmp_path, [[make_message("b")], [make_message("a", one_hour_later)]]
    )
    assert collect_sorted_rows(decode_cells(restarted_job.run())) == [
        (ROW_KEY, "b", 1),
        (f"{one_hour_later + 2000} ms", "a", 2),
    ]


def test_rerunning_plan_with_same_output_is_idempotent(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path / "data",
        messages=[[make_message("a", offset=offset) for offset in range(4)]],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            counting.stream_resume(spark, data_dir, output=f"{tmp_path}/out")
        ) == [(ROW_KEY, "a", 4)]


def test_new_run_upserts_cells_and_preserves_rest_of_row(spark, tmp_path):
    job = make_count_job(spark, tmp_path, [[make_message("a a c")]])
    job.store.put(
        make_df(
            spark,
            CELL_WRITES,
            [
                cell_write(9, "a", 5, row_key=ROW_KEY),
                cell_write(10, "b", 1, row_key=ROW_KEY),
            ],
        )
    )
    assert collect_sorted_rows(decode_cells(job.run())) == [
        (ROW_KEY, "a", 2),
        (ROW_KEY, "b", 1),
        (ROW_KEY, "c", 1),
    ]


def test_retried_batch_keeps_row_key_with_processing_time_clock(spark, tmp_path):
    job = make_count_job(
        spark, tmp_path, ONE_BATCH_IN_THREE_FILES, clock=trigger_time()
    )
    assert fail_after_write(job, 0)
    [(first_key,)] = collect_sorted_rows(job.result().select("row_key").distinct())
    stored_cells = collect_sorted_rows(decode_cells(job.run(every_ms=100)))
    last_key = stored_cells[-1][0]
    assert first_key < last_key
    assert stored_cells == [
        (first_key, "a", 2),
        (first_key, "b", 1),
        (last_key, "a", 1),
        (last_key, "c", 1),
    ]


def test_live_word_count_totals_match_sql(spark):
    data_dir = sample_data_dir("sf0.001")
    actual = collect_sorted_rows(counting.live_word_count(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        run_sql(data_dir, "SELECT word, count(*) FROM words GROUP BY word")
    )
    assert all(1 <= stored_rows <= total for _, total, stored_rows in actual)
    assert max(stored_rows for *_, stored_rows in actual) == 3


def test_job_writes_to_external_store_and_fails_on_put_error(spark, tmp_path):
    puts_dir = tmp_path / "puts"

    # Fake client that writes each put to a file and fails if the directory does not exist.
    class FakeClient:
        def put(self, row_key, columns):
            (puts_dir / uuid.uuid4().hex).write_text(
                "".join(f"{row_key} {c} {v.hex()}\n" for c, v in columns.items())
            )

    @contextmanager
    def connect():
        yield FakeClient()

    job = make_count_job(spark, tmp_path, [[make_message("a  a")]], connect=connect)
    with pytest.raises(StreamingQueryException, match="FileNotFoundError"):
        job.run()
    puts_dir.mkdir()
    job.run()
    assert sorted(
        line
        for put_file in puts_dir.iterdir()
        for line in put_file.read_text().splitlines()
    ) == [
        f"b'{ROW_KEY}' b'word_counts:' 00000001",
        f"b'{ROW_KEY}' b'word_counts:a' 00000002",
    ]


def test_hbase_option_opens_table_and_closes_connection(spark, tmp_path, monkeypatch):
    CellStore.create(spark, f"{tmp_path}/store")
    source = MESSAGES.path(make_data_dir(tmp_path / "data"))
    argv = [
        source,
        "chat",
        "SSL",
        "g",
        "--store",
        f"{tmp_path}/store",
        "--hbase",
        "gateway:9095",
    ]
    # Mock the HBase client package.
    monkeypatch.setitem(sys.modules, "happybase", mock_happybase := Mock())
    connection = mock_happybase.Connection.return_value
    with create_count_job(spark, parse_job_arguments(argv)).connect() as table:
        assert table is connection.table.return_value
    mock_happybase.Connection.assert_called_once_with("gateway", 9095)
    connection.table.assert_called_once_with("test_counts")
    connection.close.assert_called_once()


@pytest.mark.parametrize("merge_join", [False, True])
def test_resumed_group_records_highest_position_per_partition(
    spark, tmp_path, merge_join
):
    if merge_join:
        spark = spark.newSession()
        spark.conf.set("spark.sql.adaptive.enabled", False)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    restart_ms = T0 + 10_000
    files = [
        [
            make_message("late", restart_ms, offset=9),
            make_message("new", restart_ms, partition=1, offset=4),
        ],
        [
            make_message("read", offset=4),
            make_message("backlog", offset=5),
            make_message("lost", partition=1, offset=3),
        ],
    ]
    job = ResumedGroupJob(
        make_file_stream(spark, tmp_path, files),
        make_df(spark, CONSUMER_GROUPS, [("g", "chat", None)]),
        make_df(
            spark,
            OFFSET_COMMITS,
            [(1, "g", "chat", 0, 5, T0), (2, "g", "chat", 0, 8, T0 + 1)],
        ),
        CellStore.create(spark, f"{tmp_path}/store"),
        f"{tmp_path}/job",
        group_name="g",
        stopped_ms=T0 + 1,
        restarted_ms=restart_ms,
    )
    first_row_key = f"{restart_ms + 2000} ms"
    assert collect_sorted_rows(decode_cells(job.run())) == [
        (first_row_key, word, 1) for word in ("backlog", "late", "new")
    ]
    assert collect_sorted_rows(job.positions.read()) == [
        ("g", "chat", 0, 10),
        ("g", "chat", 1, 5),
    ]


def test_each_consumer_group_writes_to_separate_store_dir(spark, tmp_path):
    groups = [("one", "chat", None), ("two", "chat,alerts", None)]
    data_dir = make_data_dir(
        tmp_path,
        messages=[[make_message("a"), make_message("a", topic="alerts")]],
        consumer_groups=[groups],
    )
    counting.group_word_counts(spark, data_dir, output=f"{tmp_path}/out")
    store_dirs = sorted(Path(tmp_path, "out", "test_counts").glob("group_name=*"))
    stored_cells = [
        collect_sorted_rows(decode_cells(CellStore(spark, str(path)).cells()))
        for path in store_dirs
    ]
    assert stored_cells == [[(ROW_KEY, "a", 1)], [(ROW_KEY, "a", 2)]]


def test_kafka_options_deduplicate_topics_without_trimming():
    assert build_kafka_options("h:1,i:2", "b,a, c,b,", "SASL_SSL", "g") == {
        "kafka.bootstrap.servers": "h:1,i:2",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.kerberos.service.name": "kafka",
        "kafka.group.id": "g",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000000",
        "failOnDataLoss": "true",
    }


def test_kafka_records_convert_to_messages_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long"
    kafka_schema += ", timestamp timestamp, timestampType int"
    records_df = (
        spark.range(1)
        .select(F.lit(None).cast(f"struct<{kafka_schema}>").alias("record"))
        .select("record.*")
    )
    assert to_messages(records_df).dtypes == make_df(spark, MESSAGES, []).dtypes
