"""Delete senders from the archive and remove their contribution to the stored word counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import BATCH_MS, batch_time
from wordtide.operators.cells import encode_cells
from wordtide.operators.store_upkeep import compact
from wordtide.operators.words import words
from wordtide.sources.tables import CELL_KEY
from wordtide.store.archive import MessageArchive, has_duplicates
from wordtide.store.cell_store import CellStore
from wordtide.store.filesystem import RemovePathsFn
from wordtide.store.period_log import EMPTY_SPAN, Span
from wordtide.store.workspace import materialize


def erase_senders(
    archive: MessageArchive,
    store: CellStore,
    senders: Sequence[bytes],
    remove_paths: RemovePathsFn,
) -> None:
    """Delete archived rows whose key is in `senders`, and update or delete the affected cells.

    The store must hold the archived stream's counts by arrival time. Cells are recomputed rather than
    decremented, and the archive is modified last, so the operation is idempotent and safe to retry after a
    failure at any point. A restarted counting job adds to the corrected counts. Only periods containing these
    senders are rewritten, and superseded files from both tables are passed to `remove_paths`. Stop any jobs
    that write to those periods first.
    """
    is_erased = F.col("msg_key").isin(list(senders)).eqNullSafe(True)
    arrival_span = Span.touched(archive.records.read().filter(is_erased), "arrival_ms")
    if arrival_span:
        deliveries = archive.deliveries(_pad_span_by_batch(arrival_span))
        # An interrupted erasure may have left duplicate rows.
        if has_duplicates(deliveries):
            deliveries = deliveries.distinct()
        compact(
            store,
            remove_paths,
            EMPTY_SPAN,
            materialize(
                _recount_affected_cells(deliveries.withColumn("is_erased", is_erased)),
                "recounts",
            ),
        )
        for table in archive.tables:
            table.erase(is_erased, arrival_span)
    for table in archive.tables:
        table.hand_over(remove_paths)


def _pad_span_by_batch(span: Span) -> Span:
    return span._replace(first=span.first - BATCH_MS, last=span.last + BATCH_MS)


def _recount_affected_cells(deliveries: DataFrame) -> DataFrame:
    """Recompute the cells affected by the erasure from the remaining rows; a count of 0 becomes a null value."""
    is_erased = F.col("is_erased")
    counts = (
        words(deliveries, batch_time(), "is_erased", "n_deliveries")
        .groupBy("batch_time_ms", "word")
        .agg(
            F.sum(F.when(~is_erased, F.col("n_deliveries")).otherwise(0)).alias("n"),
            F.bool_or(is_erased).alias("was_fed"),
        )
    )
    cells = encode_cells(counts.filter("was_fed").withColumn("remains", F.col("n") > 0))
    return cells.select(
        *CELL_KEY, F.when(F.col("remains"), F.col("cell_value")).alias("cell_value")
    )
