"""Helpers for building test tables and comparing results with the reference SQL statements."""

import math
import os
import re
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordtide.plans.statements import build_statement, with_shared_ctes
from wordtide.sources.tables import ALL_TABLES, Table
from wordtide.store import workspace

# 2024-03-01 01:00 UTC, aligned to an hour boundary.
T0 = 1_709_254_800_000


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_message(
    value, at=T0, *, topic="chat", partition=0, offset=0, key=b"k", record_time=None
) -> tuple:
    """Build a `messages` row. Times are epoch milliseconds, and string values are UTF-8 encoded."""
    value_bytes = value.encode() if isinstance(value, str) else value
    return topic, partition, offset, key, value_bytes, record_time, 0, at


def cell_write(
    write_id, word, count, *, batch=T0, at=None, row_key=None, family="word_counts"
) -> tuple:
    """Build a `cell_writes` row, encoding string words and integer counts as bytes."""
    qualifier = word.encode() if isinstance(word, str) else word
    value = count.to_bytes(4, "big", signed=True) if isinstance(count, int) else count
    key = f"{batch} ms" if row_key is None else row_key
    return write_id, key, family, qualifier, value, batch if at is None else at


def to_arrow_table(ddl: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    arrays = [
        pa.array(
            values,
            (
                pa.timestamp("ms", "UTC")
                if pa.types.is_timestamp(field.type)
                else field.type
            ),
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.table(arrays, names=schema.names).cast(schema)


def small(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(ddl, rows))


def make_df(spark: SparkSession, table: Table, rows: Sequence[tuple]) -> DataFrame:
    return small(spark, table.schema, rows)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str,
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = small(spark, f"number int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("number", function(F.col("value")).alias("result"))
        )
    ]


def add_files(data_dir: Path, table: Table, *files: Sequence[tuple]) -> None:
    """Append one Parquet file per list of rows, with increasing modification times so a stream reads them in order."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    for file_index, rows in enumerate(files, start=len(list(table_dir.iterdir()))):
        path = table_dir / f"part-{file_index:03}.parquet"
        pq.write_table(to_arrow_table(table.schema, rows), path)
        os.utime(path, (T0 // 1000 + file_index,) * 2)


def make_data_dir(data_dir: Path, **files_by_table: Sequence[Sequence[tuple]]) -> str:
    """Write the given files for each table and return the directory. Unspecified tables get an empty file."""
    for table in ALL_TABLES:
        add_files(data_dir, table, *files_by_table.get(table.name, [[]]))
    return str(data_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = table.path(data_dir)
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{path}{'/*.parquet' if os.path.isdir(path) else ''}'"
        )
    return connection


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the shared CTEs, and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(with_shared_ctes(query)).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return _sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows_scanned(rows: DataFrame) -> int:
    """Count the rows a shuffle-free plan reads from its files after statistics-based data skipping."""
    execution = rows.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    scans = execution.executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def get_skew_join_keys(monkeypatch, job: Callable[[], DataFrame]) -> set[str]:
    """Return the keys of each join where Spark splits a skewed partition, in a job or its materialized steps."""
    steps, write_table = [], workspace.write_table
    with monkeypatch.context() as patch:
        patch.setattr(
            workspace,
            "write_table",
            lambda rows, path: steps.append(rows) or write_table(rows, path),
        )
        # The steps are re-executed below, so iterative jobs must retain their intermediate tables.
        patch.setattr(
            workspace.IterationCheckpointer,
            "store",
            lambda self, rows: workspace.materialize(rows, self.name),
        )
        steps.append(job())
    join_keys = []
    for step in steps:
        if "Join" in physical_plan(step):
            step._jdf.queryExecution().toRdd().count()
            join_keys += re.findall(
                r"Join\(skew=true\) \[(.*?)\], \[", physical_plan(step)
            )
    return {" ".join(dict.fromkeys(re.findall(r"(\w+)#\d", key))) for key in join_keys}


@contextmanager
def recorded(monkeypatch, owner, name):
    """Spy on a method, yielding a list that captures its return values while the context is active."""
    results, method = [], getattr(owner, name)

    def spy(*args, **kwargs):
        results.append(method(*args, **kwargs))
        return results[-1]

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, spy)
        yield results


def assert_matches_statement(
    result_df: DataFrame, job_name: str, data_dir: str
) -> None:
    """Assert that the result has the same columns, column order and rows as the job's reference SQL statement."""
    with connect(data_dir) as connection:
        expected = connection.sql(build_statement(job_name))
        assert result_df.columns == expected.columns
        assert_same_rows(
            collect_sorted_rows(result_df), _sort_rows(expected.fetchall())
        )


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by string, bytes and integer columns only, nulls first, so float rounding cannot misalign rows."""
    exact_types = (str, bytes, int)
    return sorted(
        rows,
        key=lambda row: [
            (True, value) if isinstance(value, exact_types) else (False,)
            for value in row
        ],
    )
