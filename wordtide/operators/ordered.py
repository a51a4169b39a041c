"""Ordered window operations that stay parallel under key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.store.workspace import materialize

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
Measure = tuple[Callable[[Column | str], Column], Column | str]

_BLOCK_COL = "_block"
_CARRY_COL = "_carried"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    *,
    descending: bool = False,
    include_current: bool = True,
    **measures: Measure,
) -> DataFrame:
    """Add running aggregates per key, like a window function, without sending all of a key's rows to one task.

    `block` splits the sort order into ranges of bounded size and must be non-decreasing in `order_by`.
    Each block is pre-aggregated to one row and seeded with the aggregate of the preceding blocks, so
    blocks can be processed in parallel. `order_by` must be unique within a key. `df` is read twice, so
    materialize it first if it is expensive to compute.
    """
    direction = F.desc if descending else F.asc
    inputs = df.withColumns(
        {
            _BLOCK_COL: block,
            **{name: _to_column(source) for name, (_, source) in measures.items()},
        }
    )

    block_totals = inputs.groupBy(*keys, _BLOCK_COL).agg(
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()]
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(direction(_BLOCK_COL))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = block_totals.withColumns(
        {
            name: agg_fn(name).over(preceding_window)
            for name, (agg_fn, _) in measures.items()
        }
    )

    block_window = (
        Window.partitionBy(*keys, _BLOCK_COL)
        .orderBy(F.desc(_CARRY_COL), *map(direction, order_by))
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )
    return (
        inputs.withColumn(_CARRY_COL, F.lit(False))
        .unionByName(
            carry_rows.withColumn(_CARRY_COL, F.lit(True)), allowMissingColumns=True
        )
        .withColumns(
            {
                name: agg_fn(name).over(block_window)
                for name, (agg_fn, _) in measures.items()
            }
        )
        .filter(~F.col(_CARRY_COL))
        .drop(_BLOCK_COL, _CARRY_COL)
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    *payload_cols: str,
) -> DataFrame:
    """Add a `previous` struct with the preceding row's sort and payload columns, or null for a key's first row."""
    return with_running_aggregates(
        df,
        keys,
        order_by,
        block,
        include_current=False,
        previous=(F.max, F.struct(*order_by, *payload_cols)),
    )


def compute_running_aggregates_at(
    facts: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    position_col: str,
    block: Column,
    *,
    descending: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Compute inclusive running aggregates of each key's facts at every position in `facts` or `probes`.

    This answers any number of range queries with one sort, whereas a range join would pair every
    query with every fact. Facts at the same position are reduced to their maximum value, which
    also removes duplicates. `probed` flags the positions present in `probes`.
    """
    measure_cols = [
        _to_column(source).alias(name) for name, (_, source) in measures.items()
    ]
    positions = (
        facts.select(*keys, position_col, *measure_cols, F.lit(False).alias("probed"))
        .unionByName(
            probes.select(*keys, position_col, F.lit(True).alias("probed")),
            allowMissingColumns=True,
        )
        .groupBy(*keys, position_col)
        .agg(*[F.max(name).alias(name) for name in (*measures, "probed")])
    )
    running_measures = {name: (agg_fn, name) for name, (agg_fn, _) in measures.items()}
    return with_running_aggregates(
        materialize(positions, "positions"),
        keys,
        [position_col],
        block,
        descending=descending,
        **running_measures,
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per key, with their 1-based rank in `pos`.

    For `k` up to 1000, Spark applies the per-key limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("pos", row_number).filter(F.col("pos") <= k)


def sessionize_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
) -> DataFrame:
    """Assign each key's intervals to sessions, identified by `stretch_start` and split at gaps above `max_gap`.

    Intervals may overlap. Callers pre-aggregate their rows to one interval per key and time bucket,
    so a key's window partition grows with the time range rather than with its row count.
    """
    time_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.when(
        previous_max_end.isNull() | (F.col(start_col) - previous_max_end > max_gap),
        F.col(start_col),
    )
    with_session_starts = intervals.withColumn("stretch_start", session_start)
    return with_session_starts.withColumn(
        "stretch_start", F.max("stretch_start").over(time_window)
    )


def _to_column(source: Column | str) -> Column:
    return F.col(source) if isinstance(source, str) else source
