"""Create the table, run the counting job, scan or compact the store, or run any other job."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wordtide import plans
from wordtide.functions.clock import BATCH_MS
from wordtide.operators.cells import KeyRange
from wordtide.operators.store_upkeep import compact
from wordtide.store.cell_store import CellStore
from wordtide.store.filesystem import print_files
from wordtide.store.period_log import MAX_TIMESTAMP_MS, Span
from wordtide.store.workspace import write_table
from wordtide.streaming.heartbeat import await_with_heartbeat
from wordtide.streaming.launch import add_job_arguments, create_count_job

Job = Callable[..., DataFrame]

# Capturing the Python call site of every column would add significant overhead to a two-second trigger.
SESSION_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in `wordtide.plans` that take `spark` and `data_dir` first, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wordtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    create_parser = subparsers.add_parser("create", help="create the table of counts")
    create_parser.add_argument("--store", required=True, help="folder of the store")
    create_parser.set_defaults(action=_create)

    count_parser = subparsers.add_parser(
        "count", help="count words in two-second batches and store them"
    )
    add_job_arguments(count_parser)
    count_parser.add_argument(
        "--once", action="store_true", help="stop when the present input is used up"
    )
    count_parser.set_defaults(action=_count)

    scan_parser = subparsers.add_parser(
        "scan", help="print rows of the store in key order"
    )
    scan_parser.add_argument("--store", required=True, help="folder of the store")
    scan_parser.add_argument(
        "--limit", type=int, default=1, help="number of rows, each with all its cells"
    )
    scan_parser.add_argument("--start-row", help="least row key, or a prefix of it")
    scan_parser.add_argument("--stop-row", help="row key before which to stop")
    scan_parser.add_argument(
        "--reverse", action="store_true", help="begin with the last row"
    )
    scan_parser.add_argument(
        "--word",
        action="append",
        help="read only the cells of this word; may be repeated",
    )
    scan_parser.set_defaults(action=_scan)

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite the store into few files and print those now redundant"
    )
    compact_parser.add_argument("--store", required=True, help="folder of the store")
    compact_parser.add_argument(
        "--since-ms", type=int, help="leave the periods before this batch time alone"
    )
    compact_parser.set_defaults(action=_compact)

    run_parser = subparsers.add_parser("run", help="run a job over a data folder")
    job_subparsers = run_parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        _add_run_arguments(
            job_subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName("wordtide")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    arguments.action(spark, arguments)


def _add_run_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="folder that holds the input tables")
    parser.add_argument(
        "--output",
        help="new folder for the job's `result` and for the `tables` that it keeps",
    )
    for parameter in _get_job_parameters(job):
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=str if parameter.annotation is str else int,
            default=parameter.default,
            help="default: %(default)s",
        )
    parser.set_defaults(action=_run, job=job)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job-specific parameters, each of which is a string or an integer."""
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "data_dir", "output")
    ]


def _create(spark: SparkSession, arguments: argparse.Namespace) -> None:
    CellStore.create(spark, arguments.store)


def _count(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = create_count_job(spark, arguments).start(
        None if arguments.once else BATCH_MS
    )
    if arguments.once or arguments.quiet:
        query.awaitTermination()
    else:
        await_with_heartbeat(query)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    time_range = (
        None
        if arguments.since_ms is None
        else Span(arguments.since_ms, MAX_TIMESTAMP_MS)
    )
    compact(CellStore.open(spark, arguments.store), print_files, time_range)


def _scan(spark: SparkSession, arguments: argparse.Namespace) -> None:
    key_range = KeyRange(arguments.start_row, arguments.stop_row)
    cells_df = CellStore.open(spark, arguments.store).scan(
        arguments.limit, key_range, arguments.reverse, arguments.word
    )
    for cell in cells_df.orderBy(
        "row_key", "pos", ascending=[not arguments.reverse, True]
    ).toLocalIterator():
        qualifier = cell.qualifier_hex if cell.word is None else cell.word
        value = cell.value_hex if cell.n is None else cell.n
        print(
            f"{cell.row_key}  column={cell.column_family}:{qualifier}, timestamp={cell.written_at_ms}, value={value}"
        )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = arguments.job
    job_kwargs = {
        parameter.name: getattr(arguments, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    if arguments.output and "output" in inspect.signature(job).parameters:
        job_kwargs["output"] = f"{arguments.output}/tables"
    result_df = job(spark, arguments.data_dir, **job_kwargs)
    if arguments.output:
        result_df = write_table(result_df, f"{arguments.output}/result")
    result_df.show()
