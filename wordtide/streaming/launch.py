"""Launch the word count job from its four arguments: source, topics, security protocol and consumer group."""

import argparse
import re
import time
import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.consumers import compute_offset_ranges
from wordtide.operators.words import subscribe
from wordtide.sources import kafka
from wordtide.sources.replay import stream_files
from wordtide.sources.tables import MESSAGES
from wordtide.store.cell_store import CellStore
from wordtide.store.client import hbase_connection_factory
from wordtide.store.positions import OffsetTable
from wordtide.store.workspace import write_table
from wordtide.streaming.counting import CountJob, trigger_time
from wordtide.streaming.positions import OffsetCommitJob, OffsetRangesJob
from wordtide.streaming.preview import print_preview


def add_job_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "source", help="Kafka brokers as host:port,... or the path of archived messages"
    )
    parser.add_argument("topics", help="comma-separated topic names")
    parser.add_argument(
        "protocol",
        choices=kafka.SECURITY_PROTOCOLS,
        help="security protocol of the brokers",
    )
    parser.add_argument(
        "group",
        help="consumer group; starting a group again continues where it stopped",
    )
    parser.add_argument(
        "--store", required=True, help="folder of the store; its table must exist"
    )
    parser.add_argument(
        "--hbase",
        metavar="HOST[:PORT]",
        help="Thrift gateway of an HBase that also gets the cells",
    )
    parser.add_argument(
        "--skip-nulls",
        action="store_true",
        help="pass over null values instead of stopping",
    )
    parser.add_argument(
        "--quiet", action="store_true", help="print no preview of the batches"
    )
    parser.add_argument(
        "--max-records",
        type=int,
        default=kafka.MAX_RECORDS_PER_TRIGGER,
        help="the most records that a trigger takes from the brokers; default: %(default)s",
    )
    parser.add_argument(
        "--compact-every",
        type=int,
        metavar="TRIGGERS",
        help="move the store's log into its base this often",
    )
    parser.add_argument(
        "--positions",
        help="table of committed positions to start from and to commit to",
    )
    parser.add_argument(
        "--started-ms",
        type=int,
        help="with --positions and an archive: a partition without a position starts at its end as of this time",
    )
    parser.add_argument(
        "--stopped-ms",
        type=int,
        help="with --positions and an archive: stop at each partition's end as of this time",
    )
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a further option of the Kafka source, such as minPartitions",
    )


def parse_job_arguments(argv: Sequence[str]) -> argparse.Namespace:
    """Parse the job's arguments, exiting with a usage message if required ones are missing."""
    parser = argparse.ArgumentParser(prog="wordtide count")
    add_job_arguments(parser)
    return parser.parse_args(argv)


def create_count_job(spark: SparkSession, arguments: argparse.Namespace) -> CountJob:
    """Create the job from parsed arguments. The consumer group's checkpoint is kept next to the store's table.

    Kafka records are batched by trigger time. Archived records are batched by arrival time, unless the
    archive replaces Kafka for a group with an offset table, in which case trigger time is used.
    """
    store = CellStore.open(spark, arguments.store)
    job_dir = f"{arguments.store}/groups/group-{quote(arguments.group, safe='')}"
    positions = OffsetTable(spark, arguments.positions) if arguments.positions else None
    options = {
        "skip_nulls": arguments.skip_nulls,
        "show": None if arguments.quiet else print_preview,
        "connect": (
            hbase_connection_factory(arguments.hbase) if arguments.hbase else None
        ),
        "compact_every": arguments.compact_every,
    }
    if all(
        re.fullmatch(r"[^/]+:\d+", broker) for broker in arguments.source.split(",")
    ):
        messages = _read_kafka_stream(spark, arguments, positions)
        if positions is None:
            return CountJob(messages, store, job_dir, clock=trigger_time(), **options)
        return OffsetCommitJob(
            messages, store, job_dir, positions, arguments.group, **options
        )

    messages = subscribe(
        stream_files(spark, arguments.source, MESSAGES.schema), arguments.topics
    )
    if positions is None:
        return CountJob(messages, store, job_dir, **options)
    # These runs resume from committed offsets only, so each gets its own checkpoint.
    job_dir = f"{job_dir}/run-{uuid.uuid4().hex}"
    archive = subscribe(
        spark.read.schema(MESSAGES.schema).parquet(arguments.source), arguments.topics
    )
    started_ms = (
        time.time_ns() // 1_000_000
        if arguments.started_ms is None
        else arguments.started_ms
    )
    ranges = compute_offset_ranges(
        archive, positions.read(arguments.group), started_ms, arguments.stopped_ms
    )
    ranges = write_table(ranges, f"{job_dir}/ranges")
    return OffsetRangesJob(
        messages, ranges, store, job_dir, positions, arguments.group, **options
    )


def _read_kafka_stream(
    spark: SparkSession, arguments: argparse.Namespace, positions: OffsetTable | None
) -> DataFrame:
    subscription = (
        arguments.source,
        arguments.topics,
        arguments.protocol,
        arguments.group,
    )
    options = kafka.build_kafka_options(*subscription, arguments.max_records) | dict(
        arguments.kafka_option
    )
    if positions is not None:
        offsets = subscribe(positions.read(arguments.group), arguments.topics).collect()
        options["startingOffsets"] = kafka.build_starting_offsets(
            kafka.broker_partitions(spark, options), offsets
        )
    return kafka.stream_kafka(spark, options)
