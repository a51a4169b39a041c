"""Write cells to an external wide-column store: HBase, or any store with a caller-supplied client."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from itertools import chain, groupby, islice
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wordtide.functions.cell_bytes import COUNTS_TABLE

CELLS_PER_PUT = 5_000
THRIFT_PORT = 9090


class TableClient(Protocol):
    """Client for an open table, matching the interface of common Python HBase clients."""

    def put(self, row_key: bytes, columns: Mapping[bytes, bytes]) -> None:
        """Upsert the given `family:qualifier` columns of one row, leaving its other columns unchanged."""


ConnectionFactory = Callable[[], AbstractContextManager[TableClient]]


def hbase_connection_factory(
    gateway: str, table: str = COUNTS_TABLE
) -> ConnectionFactory:
    """Return a connection factory for an existing HBase table via Thrift `host[:port]`. Executors need `happybase`."""
    host, _, port = gateway.partition(":")

    @contextmanager
    def connect() -> Iterator:
        try:
            import happybase
        except ImportError as error:
            raise ImportError(
                "writing to HBase needs the happybase package on every executor"
            ) from error
        with closing(
            happybase.Connection(host, int(port or THRIFT_PORT))
        ) as connection:
            yield connection.table(table)

    return connect


def put_cells(
    cells: DataFrame, connect: ConnectionFactory, cells_per_put: int = CELLS_PER_PUT
) -> None:
    """Write cells from all partitions in parallel, with at most `cells_per_put` cells per request.

    `connect` runs on the executors, once per non-empty partition. A failed put fails the task;
    retries are idempotent because a put overwrites values rather than incrementing them.
    """

    def write_partition(rows: Iterator[Row]) -> None:
        first = next(rows, None)
        if first is None:
            return
        with connect() as table:
            for row_key, row_cells in groupby(
                chain([first], rows), key=lambda cell: cell.row_key
            ):
                columns = (
                    (bytes(cell.column), bytes(cell.cell_value)) for cell in row_cells
                )
                while request := dict(islice(columns, cells_per_put)):
                    table.put(row_key.encode(), request)

    column = F.concat(
        F.concat("column_family", F.lit(":")).cast("binary"), "qualifier"
    ).alias("column")
    cells.select("row_key", column, "cell_value").sortWithinPartitions(
        "row_key"
    ).foreachPartition(write_partition)
